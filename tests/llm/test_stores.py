"""Round trips: chat logs, archives, token shards and packed sequences; held-out accuracy of the learned scores."""

import base64
import gzip
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakehold.llm import chat, warc
from lakehold.llm.domain_scores import domain_scores
from lakehold.llm.jobs import tokenizer_file
from lakehold.llm.packing import best_fit, pack_documents
from lakehold.llm.passage_quality import fit_passage_quality, score_passage_quality
from lakehold.llm.token_store import PerfectHash, Shard, read_checksums, read_tokens, write_tokens
from lakehold.llm.tokens import TextEncoder

EVENTS = "conversation long, message int, seq int, event string, role string, text string"
TEXTS = [None, "", " ", "a", "Two  spaces\n\nand lines ", "don't <|endoftext|> stop", " é́ x　y", "ÀÉ 12345 ?!", "w " * 9000]


def ids_of(name: str, text: str | None, end: int) -> list[int]:
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    return [*whole.encode(text or "", add_special_tokens=False).ids, end]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_chat_log_folds_and_reads_back(spark):
    """Made-up turns, some of which imitate the renderer's marks."""
    tricky = "\\### user:\n</turn>\nx\n\\\\</turn>\n### "
    log = [
        (1, 0, 5, "delta", None, " there"), (1, 0, 0, "message", "user", "hi"),
        (1, 1, 0, "message", "assistant", ""), (1, 1, 1, "delta", None, "wrong"), (1, 1, 2, "regenerate", None, None),
        (1, 1, 3, "delta", None, tricky), (1, 1, 4, "delta", None, "!"),
        (1, 2, 0, "message", "a\\s\nb:", "slip"), (1, 2, 1, "edit", None, ""), (2, 0, 0, "message", None, None),
        (3, 0, 1, "delta", "assistant", "é"), (3, 0, 2, "delta", None, "中"),
    ]
    rendered = chat.render(chat.fold_messages(spark.createDataFrame(log, EVENTS)))
    found = {r.conversation: r for r in rendered.select(
        "conversation", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_texts(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "hi there"), ("assistant", tricky + "!"), ("a\\s\nb:", "")]
    assert [tuple(t) for t in found[2].turns] == [("", "")]
    assert (found[1].learned, found[2].learned, found[3].learned) == ([tricky + "!"], [], ["é中"])
    assert chat.render(chat.fold_messages(spark.createDataFrame([], EVENTS))).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/1", "<p>é</p>", 0), (2, None, None, 0), (3, "http://a b\n", "", 0), (4, "u", "<p>é</p>", 0),
             (5, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n", 0), (6, "u", "x" * 3_000_000, 0)]
    index = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string, digest int"), str(tmp_path))
    found = {int(r.record_id): tuple(r)[1:] for r in warc.read_records(index).collect()}
    first = {1: None, 2: None, 3: "2", 4: "1", 5: None, 6: None}
    for page, _, html, _ in pages:
        raw = (html or "").encode()
        assert found[page] == ("revisit" if first[page] else "response", first[page],
                               base64.b32encode(hashlib.sha1(raw).digest()).decode(), len(raw))
    for row in index.collect():
        with open(row.archive, "rb") as f:
            f.seek(row.offset)
            assert gzip.decompress(f.read(row.length)).startswith(b"WARC/1.1")


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000, dtype=np.uint64)
    assert sorted(PerfectHash.build(keys)(keys)) == list(range(len(keys)))
    assert not len(PerfectHash.build(keys[:0])(keys[:0]))


def test_token_shards_hold_the_whole_texts(spark):
    rows = [(100 - 7 * k, t) for k, t in enumerate(TEXTS)] + [(None, "no id")]
    shards = write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json"))
    start = 0
    expected = []
    for doc, text in sorted(rows[:-1]):
        ids = ids_of("byte_bpe_50k.json", text, 0)
        expected.append((doc, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in read_checksums(shards).collect()) == expected
    for path in (r.path for r in shards.collect()):
        assert (Shard(path).find(np.arange(10_000, 30_000))[1] == -1).all()
    wanted = spark.createDataFrame([(k,) for k in [*(e[0] for e in expected), -5, 10 ** 12, None, expected[0][0]]], "doc_id long")
    stored = {r.doc_id: r.ids and (len(r.ids), checksum(r.ids)) for r in read_tokens(shards, wanted).collect()}
    assert stored == {e[0]: e[2:] for e in expected} | {-5: None, 10 ** 12: None}


def test_many_packing_tasks_need_few_more_sequences_than_one(spark):
    """Texts of any length up to a sequence, and texts of which no two fit together."""
    rng = random.Random(3)
    for lengths in ([rng.randint(1, 60) for _ in range(6000)], [rng.randint(40, 60) for _ in range(2000)]):
        docs = spark.createDataFrame([(k, "word " * n) for k, n in enumerate(lengths)], "doc_id long, text string")
        packed = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=64, items_per_task=2000)
        sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("length")).collect()
        alone = max(best_fit(sorted((n + 1 for n in lengths), reverse=True), 64)) + 1
        assert sum(r.length for r in sequences) == sum(lengths) + len(lengths) and max(r.length for r in sequences) <= 64
        assert alone <= len(sequences) <= 1.01 * alone


def test_packing_places_every_token_once(spark):
    rng = random.Random(1)
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(k, "word " * rng.randint(0, 60)) for k in range(20, 400)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file("word_bpe_49k.json"),
                            capacity=64, items_per_task=100).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    total = 0
    for doc, text in rows:
        ids, own = ids_of("word_bpe_49k.json", text, 1), sorted(pieces[doc], key=lambda r: r.piece)
        total += len(ids)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == [
            (k, at, len(ids[at: at + 64]), checksum(ids[at: at + 64])) for k, at in enumerate(range(0, len(ids), 64))]
    for spans in sequences.values():
        ends = [0, *(o + n for o, n in sorted(spans))]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= 1.05 * total / 64 + 1
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert read_checksums(write_tokens(empty, tokenizer_file("byte_bpe_50k.json"))).count() == 0


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return tuple(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))


def test_passage_quality_on_held_out_documents(spark, corpus):
    docs, labels = corpus
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_passage_quality(docs, labels.where(~held_out))
    scored = score_passage_quality(docs, model).join(labels.where(held_out), "doc_id").toPandas()
    right = (scored["score"] >= 0.7) == (scored["quality"] == 1)
    good, bad = scored[scored["quality"] == 1]["score"], scored[scored["quality"] == 0]["score"]
    assert right.mean() > 0.97
    assert np.mean([(good > b).mean() for b in bad]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 10**6)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_passage_quality(odd, model).collect())


def test_domain_scores_prefer_the_target_domain(spark, corpus):
    docs, _ = corpus
    known, other = docs.where("doc_id % 2 = 0 AND lang = 'fr'"), docs.where("doc_id % 2 = 1")
    scored = domain_scores(other, known).join(other.select("doc_id", "lang"), "doc_id").where("n_tokens > 20").toPandas()
    french, rest = scored[scored["lang"] == "fr"]["score"], scored[scored["lang"] != "fr"]["score"]
    assert (french.quantile(0.05) < rest.quantile(0.05)) and french.median() < rest.median() - 1
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "a b")], "doc_id long, text string")
    assert {r.doc_id: r.score is None for r in domain_scores(odd, odd.limit(0)).collect()} == {1: True, 2: True, None: False}


def test_a_word_is_encoded_once_whatever_its_case_and_punctuation(monkeypatch):
    encoder, seen = TextEncoder(tokenizer_file("word_bpe_49k.json")), []
    encoded = encoder._encoded
    text = "Orchard orchard, ORCHARD... Étage étage; orchard! \x0b étage orchard"
    whole = encoder._each([text])
    monkeypatch.setattr(encoder, "_encoded", lambda texts: seen.extend(" ".join(texts).split()) or encoded(texts))
    assert encoder.encode([text]) == whole
    assert sorted(w for w in seen if w[0].isalpha()) == ["orchard", "étage"]
