"""The command line lists jobs and shows results."""

from brigade.__main__ import main
from brigade.jobs import JOBS


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_show_runs_a_job(spark, sf0001, capsys):
    assert main(["show", "kitchen_workload", sf0001, "--rows", "3"]) == 0
    assert "kitchen_station" in capsys.readouterr().out


def test_prepare_command_writes_and_reports(spark, sf0001, scratch_dir, capsys):
    import os

    out = os.path.join(scratch_dir, "prepared")
    assert main(["prepare", sf0001, out]) == 0
    assert "lines dropped" in capsys.readouterr().out
    assert spark.read.parquet(out).count() > 0


def test_prepare_exports_command_reads_csv(spark, scratch_dir, capsys):
    import os

    orders, prices, out = (os.path.join(scratch_dir, n) for n in ("orders.csv", "prices.csv", "prepared"))
    # One restaurant's export and price list, made up for the test.
    with open(orders, "w") as f:
        f.write("Order Number,Order Date,Item Name,Quantity,Product Price,Total products\n")
        f.write("7,03/03/2025 12:30,Naan,2,0,1\n8,soon,Naan,1,1.5,1\n")
    with open(prices, "w") as f:
        f.write("Item Name,Product Price\nNaan,1.5\n")
    assert main(["prepare-exports", out, "--orders", f"r1={orders}", "--prices", f"r1={prices}", "--single-line"]) == 0
    assert "r1\t1 lines dropped" in capsys.readouterr().out
    rows = spark.read.parquet(out).select("event_id", "order_id", "order_item_value").collect()
    assert [tuple(r) for r in rows] == [(1, "r1_7", 3.0)]


def test_jobs_take_parameters(spark, sf0001, capsys):
    assert main(["show", "window_totals", sf0001, "--set", "limit=30", "--set", "size=10"]) == 0
    shown = [line for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    assert len(shown) == 1 + 3


def test_publish_and_archive_commands_write_files(spark, sf0001, scratch_dir, capsys):
    import os

    out, archive = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "archive")
    assert main(["publish", sf0001, out]) == 0
    lines = spark.read.parquet(os.path.join(sf0001, "order_items.parquet")).count()
    assert f"{lines} published, 0 failed" in capsys.readouterr().out
    assert spark.read.text(out).count() == lines
    assert main(["archive", sf0001, archive, os.path.join(scratch_dir, "checkpoint")]) == 0
    assert spark.read.json(archive).count() > 0
