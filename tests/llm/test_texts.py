"""Text operators against plain statements of what they compute, on small rows made up here."""

import hashlib
import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brigade.llm import decontamination, fingerprints, pieces, quality, secrets, similar_texts, token_archive, token_counts, toxicity, url_filter

FILLER = "the river runs past an old mill where two brothers once ground flour for every village between here and the sea until a storm took the wheel away".split()
ODD_TEXTS = ["", " ", None, "a", "a  b ", " \n b", "▁a ▁ b", "é\x00x 😀", "\t a\t\tb\n\n c\u3000 d", "<s> </s> x<0x41>", "word " * 3000, "a " * 40, "x" * 5000]


def docs(spark, texts, extra=False):
    rows = [(k, t, "clash", k) for k, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string, place long")  # names that operators use inside
    return frame if extra else frame.select("doc_id", "text")


def sentence(seed, size=60):
    return " ".join(np.random.default_rng(seed).choice(FILLER, size))


@pytest.fixture(scope="module")
def piece_model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_similar_components_match_all_pairs(spark):
    random = np.random.default_rng(5)
    texts = [*ODD_TEXTS, "a b c", "A b  C"]
    for group in range(6):
        base = sentence(group, 80).split()
        for _ in range(8):  # copies with up to five changed words
            own = list(base)
            for at in random.integers(0, len(own), random.integers(0, 6)):
                own[at] = f"new{random.integers(1000)}"
            texts.append(" ".join(own))

    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts.similar_components(docs(spark, texts, extra=True)).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in range(len(texts))}


def test_similar_components_of_an_empty_table(spark):
    assert similar_texts.similar_components(docs(spark, ["a"]).where("false")).count() == 0


def test_empty_tables_give_empty_results(spark, piece_model, tokenizer, scratch_dir):
    none = docs(spark, ["a"], extra=True).where("false")
    pages = spark.createDataFrame([], "page_id long, url string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    forest = secrets.train(secrets.starter_findings(spark))
    rows = [(k, sentence(k) + " you stupid moron" * (k % 2), k % 2) for k in range(20)]
    toxic = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    token_archive.write_archive(none, tokenizer, 2, f"{scratch_dir}/archive")
    results = {
        "quality": quality.quality(none),
        "fingerprints": fingerprints.compared_with_next(none),
        "pieces": pieces.encode(none, piece_model),
        "archive": token_archive.archive_checks(spark, f"{scratch_dir}/archive"),
        "secrets": secrets.find_secrets(none, forest),
        "redacted": secrets.redact(none, forest),
        "urls": url_filter.judge(pages, [("allow", "org/")], url_filter.train(url_filter.starter_urls(spark))),
        "leaks": decontamination.leaks(none, benchmark),
        "trees": token_counts.token_trees(none, tokenizer),
        "toxicity": toxicity.toxicity(none, toxic),
    }
    assert {name: frame.count() for name, frame in results.items()} == dict.fromkeys(results, 0)


def test_rows_without_an_id_and_repeated_rows_are_kept(spark, piece_model, tokenizer, scratch_dir):
    text = sentence(8)
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, text), (None, None)], "item_id long, text string")
    token_archive.write_archive(rows, tokenizer, 2, f"{scratch_dir}/archive")
    counts = {
        "fingerprints": fingerprints.compared_with_next(rows).count(),
        "pieces": pieces.encode(rows, piece_model).count(),
        "archive": token_archive.archive_checks(spark, f"{scratch_dir}/archive").count(),
        "trees": token_counts.token_trees(rows, tokenizer).count(),
        "redacted": secrets.redact(rows, secrets.train(secrets.starter_findings(spark))).count(),
        "quality": quality.quality(rows).count(),
    }
    assert counts == dict.fromkeys(counts, 5)
    assert [r["doc_id"] for r in decontamination.leaks(rows, benchmark).orderBy("doc_id").collect()] == [None, 1, 1]


def test_pieces_match_the_library_and_cover_the_text(spark, piece_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    texts = [*ODD_TEXTS, *(sentence(k) for k in range(5))]
    encoded = {r["doc_id"]: r for r in pieces.encode(docs(spark, texts, extra=True), piece_model).collect()}
    digests = {r["doc_id"]: r for r in pieces.round_trips(docs(spark, texts), piece_model).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "")
        assert encoded[k]["ids"] == ids
        assert (encoded[k]["ends"] or [0])[-1] == (len((text or "").encode()) if ids else 0)
        assert digests[k]["n_tokens"] == len(ids)
        assert digests[k]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[k]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode() if ids else b"").hexdigest()


def test_character_map_replaces_the_longest_key():
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    model = pieces.sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(normalizer.serialized_model_proto())
    found = pieces.CharacterMap(model.normalizer_spec.precompiled_charsmap)
    assert "".join(new for _, new in found.apply("ﬁne Ⅳ ｱﾊﾟｰﾄ ㍍")) == "fine IV アパート メートル"
    assert "".join(old for old, _ in found.apply("ﬁne Ⅳ")) == "ﬁne Ⅳ"


def test_archive_returns_the_tokenizers_ids(spark, tokenizer, scratch_dir):
    texts = [*ODD_TEXTS, "a <|endoftext|> b", *(sentence(k, 400) for k in range(5))]
    library = Tokenizer.from_str(tokenizer)
    token_archive.write_archive(docs(spark, texts, extra=True), tokenizer, 2, f"{scratch_dir}/archive")
    rows = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in token_archive.read_archive(spark, f"{scratch_dir}/archive").collect()}
    want = {k: [*library.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(texts)}
    assert rows == want
    starts = {r["doc_id"]: r["start"] for r in token_archive.archive_checks(spark, f"{scratch_dir}/archive").collect()}
    assert starts == {k: sum(len(want[j]) for j in range(k)) for k in want}


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    for longest in (4, 5, 12):
        lengths = token_archive.code_lengths(counts, longest)
        assert lengths[0] == 0 and lengths.max() <= longest
        assert sum(2.0**-b for b in lengths if b) == 1


def test_fingerprints_share_long_passages():
    passage = sentence(1, 30)
    a, b = (fingerprints.winnow(f"{sentence(k)} {passage} {sentence(k + 1)}")[0] for k in (10, 20))
    assert set(a.tolist()) & set(b.tolist())
    hashes, places = fingerprints.winnow("ab" * 100)
    assert len(hashes) == len(places) and (np.diff(places) > 0).all()
    assert [len(fingerprints.winnow(t)[0]) for t in ("", "a", "abc")] == [0, 1, 1]


def test_each_text_meets_the_next_one(spark):
    texts = [t for t in ODD_TEXTS]
    rows = {r["doc_id"]: r for r in fingerprints.compared_with_next(docs(spark, texts, extra=True)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        own, after = text or "", texts[k - 1] or ""  # descending ids, and after the last the first
        edited = own[: len(own) - len(own) // 2] + after[: len(own) // 2]
        assert rows[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[k]["near_edited"] <= 1


def test_counts_follow_edits(spark, tokenizer):
    texts = [*ODD_TEXTS, sentence(3, 900)]
    library = Tokenizer.from_str(tokenizer)
    trees = {r["doc_id"]: r for r in token_counts.token_trees(docs(spark, texts), tokenizer).collect()}
    size = len(texts[-1])
    edits = [(0, 3, " X  "), (size // 2, size // 2, "inserted text "), (size - 4, size, "")]
    rows = [(k, r["text"], r["n_tokens"], r["tree"], edits if k == len(texts) - 1 else None) for k, r in trees.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, tree array<long>, edits array<struct<start: int, stop: int, new: string>>")
    for row in token_counts.apply_edits(frame, tokenizer).collect():
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        if row["doc_id"] == len(texts) - 1:
            for start, stop, new in reversed(edits):
                text = text[:start] + new + text[stop:]
            assert row["encoded_chars"] < size / 2
        assert row["edited_tokens"] == len(library.encode(text, add_special_tokens=False).ids)


def test_leaks_are_found_with_other_numbers_but_not_with_mixed_ones(spark):
    item = "A train leaves the old station with 40 people and at the next stop 15 people get off while 40 bags stay on it"
    texts = [f"{sentence(1)}. {item}. {sentence(2)}", item.replace("40", "72").replace("15", "31"), item.replace("40 bags", "9 bags"), *ODD_TEXTS, sentence(3)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r["doc_id"]: r["consistent"] for r in decontamination.leaks(docs(spark, texts, extra=True), benchmark).collect()}
    assert found == {0: True, 1: True, 2: False}
    assert decontamination.without_leaks(docs(spark, texts, extra=True), benchmark).count() == len(texts) - 2


def test_leaks_are_found_with_other_names_at_sentence_starts_and_for_a_real_two(spark):
    named = "Tom buys 5 pens and 3 books. Tom gives 4 pens to Mia."
    two = "she has 2 km to walk and then rides 2 buses to the market before noon"
    benchmark = spark.createDataFrame([(1, named), (2, two)], "item_id long, text string")
    texts = [named.replace("Tom", "Anna"), two.replace("2", "6"), two.replace("2 km", "2 miles")]
    found = {(r["doc_id"], r["item_id"], r["consistent"]) for r in decontamination.leaks(docs(spark, texts), benchmark).collect()}
    assert found == {(0, 1, True), (1, 2, True), (2, 2, True)}


def test_leaks_are_found_in_parts_and_for_short_and_number_heavy_items(spark):
    long = " ".join(f"{a}{b}" for a in "bcdfghklmn" for b in ("ale", "ore", "int", "ush", "end", "ark", "oom", "ist", "ell", "arp"))
    eight, short, sums = "why do old cats sleep on warm stones", "name the largest moon", "add 17 and 25 and 31 then 4 and 9"
    benchmark = spark.createDataFrame(enumerate([long, eight, short, sums]), "item_id long, text string")
    words = long.split()
    texts = [f"x y {' '.join(words[20:45])} z", *(f"{'so ' * k}{eight} {short}" for k in range(4)), f"now {sums}", " ".join(words[:8])]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs(spark, texts), benchmark).where("consistent").collect()}
    assert found == {(0, 0), *((k, item) for k in range(1, 5) for item in (1, 2)), (5, 3)}


def test_short_items_are_reported_but_drop_no_document(spark):
    benchmark = spark.createDataFrame([(1, "Yes")], "item_id long, text string")
    texts = docs(spark, ["She said yes and left.", "No."], extra=True).withColumn("key", F.lit("clash"))
    assert [r["doc_id"] for r in decontamination.leaks(texts, benchmark).collect()] == [0]
    assert decontamination.without_leaks(texts, benchmark).count() == 2


def test_leaks_in_rows_without_an_id_or_with_a_repeated_one(spark):
    item = sentence(77, 20)
    rows = spark.createDataFrame([(None, f"so {item}"), (5, item), (5, sentence(78)), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(str(r["doc_id"]) for r in decontamination.leaks(rows, benchmark).collect()) == ["5", "None"]
    assert sorted(str(r["text"]) for r in decontamination.without_leaks(rows, benchmark).collect()) == sorted([sentence(78), "None"])


def test_secrets_are_redacted_and_other_text_stays(spark):
    forest = secrets.train(secrets.starter_findings(spark))
    # The key is made up for this test.
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [f'set token = "{key}" and go', f"see commit {key} for more", "call 9807915762804490 now", *ODD_TEXTS]
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs(spark, texts, extra=True), forest).collect()}
    assert clean == {0: 'set token = "[SECRET]" and go'} | {k: t for k, t in enumerate(texts) if k}
    assert {(r["doc_id"], r["secret"]) for r in secrets.find_secrets(docs(spark, texts), forest).collect()} >= {(0, True), (1, False), (2, False)}


def test_values_assigned_to_credential_names_are_secrets(spark):
    forest = secrets.train(secrets.starter_findings(spark))
    # All keys and passwords are made up for this test.
    key = hashlib.sha1(b"made up").hexdigest()
    texts = {
        f"export ACCESS_KEY={key[:20].upper()}\n": "export ACCESS_KEY=[SECRET]\n",
        f"GET /a?token={key}&page=2": "GET /a?token=[SECRET]&page=2",
        f"USER=bob\nAPP_SECRET={key}\nPORT=80": "USER=bob\nAPP_SECRET=[SECRET]\nPORT=80",
        "password: kiwi77\nuser: bob": "password: [SECRET]\nuser: bob",
        "DB_PASSWORD=openplease": "DB_PASSWORD=[SECRET]",
        '{"password": "it\'s a, b", "user": "bob"}': '{"password": "[SECRET]", "user": "bob"}',
        "Authorization: Bearer " + key: "Authorization: Bearer [SECRET]",
        f"the password: is {key} now": "the password: is [SECRET] now",
        "max_tokens=2048 and token_count: 17": None,
        "password=None, token = get_token()": None,
        "Her secret: work hard and rest. The secretary: Jane.": None,
    }
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs(spark, list(texts)), forest).collect()}
    assert clean == {k: new or old for k, (old, new) in enumerate(texts.items())}


def test_urls_follow_the_longest_rule_and_else_the_model(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/")]
    urls = {
        "http://WWW.Example.org/es/1?q#x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "x://example.org": ("example.org", "", None, "allow"),
        "https://a.org/ES": ("a.org", "/ES", "org/", "allow"),
        "http://best-casino-slots.example.net/en/4": ("best-casino-slots.example.net", "/en/4", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:5] for r in url_filter.judge(pages, rules, url_filter.train(url_filter.starter_urls(spark))).collect()}
    assert got == dict(enumerate(urls.values()))


def test_quality_tells_text_from_junk(spark):
    mixed = [" ".join(np.random.default_rng(k).permutation(FILLER)) for k in range(300)]  # no word repeats next to itself
    good = [t.capitalize() for t in mixed]
    bad = [*("word " * 200 + str(k) for k in range(20)), *(" ".join(f"{w}%%%" for w in mixed[k].split()) for k in range(20)), *(mixed[k].upper().replace(" ", "!! ") for k in range(20))]
    rows = {r["doc_id"]: r["voted_good"] for r in quality.quality(docs(spark, [*good, *bad, *ODD_TEXTS], extra=True)).collect()}
    assert min(rows[k] for k in range(len(good))) > 0.5 > max(rows[len(good) + k] for k in range(len(bad)))


def test_terms_are_found_with_one_edit():
    automaton = toxicity.TermAutomaton(["stupid", "scum"])
    found = {w: automaton.find(w) for w in ("stupid", "stupidly", "stuupid", "stpid", "stupis", "stupi", "stuupids", "stuupidity", "scum", "scun", "stop", "")}
    assert found == {"stupid": 2, "stupidly": 2, "stuupid": 1, "stpid": 1, "stupis": 1, "stupi": 1, "stuupids": 1, "stuupidity": 0, "scum": 2, "scun": 0, "stop": 0, "": 0}


def test_quoted_terms_count_less():
    model = toxicity.ToxicityModel(["stupid"])
    used, quoted = model.features("you are so stupid today"), model.features('the word "stupid" has six letters')
    assert used[1] > quoted[1] > 0


def test_toxicity_learns_from_labels(spark):
    rows = [(k, sentence(k) + (" you stupid moron you stupid moron" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(80)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    fresh = docs(spark, [sentence(500), sentence(501) + " stupid moron stupid", *ODD_TEXTS], extra=True)
    assert {r["doc_id"] for r in toxicity.toxicity(fresh, model).collect() if r["predicted"]} == {1}
    assert toxicity.without_toxic(fresh, model).count() == fresh.count() - 1


def test_slices_hold_every_row_once():
    batch = pa.record_batch([pa.array(["a" * k for k in range(50)])], ["text"])
    assert sum(s.num_rows for s in similar_texts.text_slices(batch, 0, 100)) == 50
