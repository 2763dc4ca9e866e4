"""Whole runs of the layers leave their outputs in the shared work folder."""

import glob

import pytest

from brigade.plans import layers
from brigade.session import checkpoint_root

OUTPUTS = {
    "prepared_table": (layers.prepared_table, "order_items/order_month=*"),
    "line_quality": (layers.line_quality, "report"),
    "batch_layer": (layers.batch_layer, "revenue_by_restaurant"),
    "speed_layer": (layers.speed_layer, "window_summaries"),
    "serving_layer": (layers.serving_layer, "serving_view"),
    "published_events": (layers.published_events, "json/key=*"),
    "stream_preview": (layers.stream_preview, "records"),
    "run_metrics": (layers.run_metrics, "runs"),
}


@pytest.mark.parametrize("name", OUTPUTS)
def test_a_run_writes_its_outputs_and_returns_its_result(spark, sf0001, name):
    job, output = OUTPUTS[name]
    assert job(spark, sf0001).count() > 0
    folder = checkpoint_root(spark).removeprefix("file:")
    assert glob.glob(f"{folder}/brigade/{name}/*/{output}/*.*")
