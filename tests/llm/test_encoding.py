"""Operators that turn texts into tokens, files and shards: exact round trips."""

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs, chat, shards, token_files
from tidemark.llm.corpus import tokenizer_file

PIECES = [" ", "  ", "\n", "a", "the", "'s", "'", "re", "é", "　", "漢", "1", ".", "!", "\t", "🎉", " I", "'ll", "<|endoftext|>"]


def texts(n):
    rng = random.Random(7)
    return ["", "x" * 3000, " " * 500] + ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(n)]


def test_joined_pieces_equal_the_whole_text():
    codec = byte_pairs.load_codec()
    small = byte_pairs.BytePairCodec(codec.ranks, leaf=3)
    for text in texts(1500):
        ids = small.encode(text)
        assert ids == codec._library.encode_ordinary(text)
        assert small.decode(ids) == text.encode()


def test_encoded_columns_decode_to_their_texts(spark):
    rows = [(i, text) for i, text in enumerate([None, *texts(50)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("mine"))
    codec = byte_pairs.load_codec()
    back = docs.withColumn("ids", byte_pairs.encode_text(codec, "text"))
    back = back.withColumn("back", byte_pairs.decode_ids(codec, "ids").cast("string"))
    assert back.filter(F.col("back") != F.coalesce("text", F.lit(""))).count() == 0
    both = back.withColumn("trip", byte_pairs.round_trip(codec, "text"))
    assert both.filter("trip.ids != ids OR cast(trip.decoded AS string) != back").count() == 0
    assert both.filter("trip.ids IS NULL OR trip.decoded IS NULL").count() == 0
    assert byte_pairs.round_trip_digests(docs.limit(0), codec).count() == 0


def test_token_files_hold_all_ids_in_order(spark, scratch):
    rows = list(enumerate([None, *texts(300)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    path = f"{scratch}/tokens"
    token_files.write_token_files(docs, token_files.encode_documents("text"), path)
    starts = {r["doc_id"]: (r["start"], r["n_tokens"]) for r in token_files.document_starts(spark, path).collect()}
    stored = {r["doc_id"]: (r["ids"], r["crc"]) for r in spark.read.parquet(path).withColumn("crc", token_files.ids_crc32("ids")).collect()}
    library = token_files.CachedTokenizer(open(tokenizer_file(token_files.TOKENIZER_FILE)).read()).tokenizer
    start = 0
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert stored[doc_id] == (ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert starts[doc_id] == (start, len(ids))
        start += len(ids)


def test_recurring_pieces_are_encoded_once(monkeypatch):
    """Made-up batches: a few words recur, the others fill the memory for known pieces."""
    monkeypatch.setattr(token_files.CachedTokenizer, "LIMIT", 100)
    tokenizer = token_files.CachedTokenizer(open(tokenizer_file(token_files.TOKENIZER_FILE)).read())
    learned, learn = [], tokenizer._learn
    monkeypatch.setattr(tokenizer, "_learn", lambda pieces: (learned.extend(pieces), learn(pieces)))
    for batch in range(6):
        rows = [f"the river {batch}x{i} river the" for i in range(80)] + ["", None, " a  b ", "the"]
        ids = tokenizer.encode(pa.array(rows), 7)
        whole = tokenizer.tokenizer.encode_batch([text or "" for text in rows], add_special_tokens=False)
        assert ids.to_pylist() == [[*text.ids, 7] for text in whole]
    assert learned.count("river") == learned.count("the") == 1


def test_shards_fit_their_limit(spark):
    rows = [(i, "x" * (i % 90)) for i in range(3000)] + [(5000, "y" * 4000), (5001, None)] + [(5002, "z" * 300)] * 9
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bits", F.lit("mine"))
    found = shards.assign_shards(docs, limit=1000).toPandas()
    assert sorted(found.doc_id) == sorted(i for i, _ in rows)
    sizes = found.groupby("shard").n_bytes.agg(["sum", "size"])
    assert (sizes[sizes["size"] > 1]["sum"] <= 1000).all()
    names = sorted(name for name in sizes.index if "." not in name)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert shards.assign_shards(docs.limit(0), limit=10).count() == 0


def test_control_strings_survive_a_chat_round_trip(spark):
    """Made-up turns full of marks from several templates."""
    marks = ["<|end|>\n", "</s>", "[INST]", "[/INST]", "<\\|x", "<<SYS>>", "<", "[", "\\", "|>", "ok", "<s>", "\n"]
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices(marks, k=rng.randrange(12)))) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, text string").select("id", "text", chat.escape("text").alias("escaped"))
    for row in df.collect():
        assert chat.unescape(row["escaped"]) == row["text"]
        assert not any(mark in row["escaped"] for mark in ("<|", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_attachments_leave_placeholders_in_order(spark):
    """A made-up turn with one part of each kind, and turns with missing values."""
    turns = spark.sql(
        "select 1 conv_id, 0 turn, 'user' role, array("
        "named_struct('kind', 'text', 'text', 'see ', 'reference', null, 'width', null, 'height', null, 'seconds', null, 'pages', null),"
        "named_struct('kind', 'image', 'text', null, 'reference', 'a.png', 'width', 57, 'height', 28, 'seconds', null, 'pages', null),"
        "named_struct('kind', 'audio', 'text', null, 'reference', 'b.wav', 'width', null, 'height', null, 'seconds', 2.0D, 'pages', null),"
        "named_struct('kind', 'document', 'text', null, 'reference', 'c.pdf', 'width', null, 'height', null, 'seconds', null, 'pages', null)) parts"
        " union all select 1, 1, 'assistant', null union all select null, null, null, null"
    )
    rows = {r["turn"]: r for r in chat.format_turns(turns).collect()}
    assert rows[0]["formatted"] == "<|user|>\nsee <|image|><|audio|><|document|><|end|>\n"
    assert [tuple(a) for a in rows[0]["attachments"]] == [("image", "a.png", 3), ("audio", "b.wav", 50), ("document", "c.pdf", 1)]
    assert rows[1]["loss_start"] == rows[1]["loss_end"] == len("<|assistant|>\n")
    assert rows[None]["formatted"] == "<||>\n<|end|>\n"
