"""Token files against the tokenizers library. All texts are made up for the tests."""

import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from glimmer.llm import token_files
from glimmer.workspace import local_path

TEXTS = [None, "", " \n\t ", "one", "One two three", "<|endoftext|>a b<|endoftext|>", "é" * 40, "a" * 3000, "x\r\ny  z\n\n",
         "İstanbul ǅ ﬁ ΟΔΟΣ", "日本語 テキスト", "same text here", "same text here",
         "a\0b \x1c c\x85d", "it's WE'LL 'Tis o'clock", "e\u0301te\u0301 1½ ١٢", "#$%~~ a.b.c"]
SCHEMA = "doc_id long, text string, tokens string, `file` int"


def written(spark, tokenizers, work, rows):
    # the extra columns have the names that the files use themselves
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    token_files.write_token_files(documents, path, work, end_id=1, row_group_bytes=1 << 16, page_bytes=1 << 10)
    own = Tokenizer.from_file(path)
    return {i: own.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows if i is not None}


def test_files_hold_the_library_ids_in_order(spark, tokenizers, work):
    ids = written(spark, tokenizers, work, [(3 * i % 17, t) for i, t in enumerate(TEXTS)])
    at = 0
    found = {r.id: r for r in token_files.with_checksums(token_files.read_token_files(spark, work)).collect()}
    assert len(found) == len(TEXTS)
    for i in sorted(ids):
        packed = np.array(ids[i], "<u4").tobytes()
        assert (found[i].start, found[i].n_tokens, found[i].crc32) == (at, len(ids[i]), zlib.crc32(packed))
        at += len(ids[i])


def test_every_document_has_the_library_ids(spark, tokenizers, tables):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    own, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    texts = [r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    texts += [f"a{chr(i)}b {chr(i)}1" for i in [*range(0x250), *range(0x2000, 0x2070)]]
    for text, expected in zip(texts, own.encode_batch(texts, add_special_tokens=False)):
        assert encoder.encode(text).tolist() == expected.ids


def test_any_stretch_of_tokens_can_be_read(spark, tokenizers, work):
    ids = written(spark, tokenizers, work, list(enumerate(TEXTS * 3)))
    everything = [t for i in sorted(ids) for t in ids[i]]
    for first, last in ((0, 5), (40, 41), (90, 700), (len(everything) - 3, len(everything) + 9), (7, 7), (10**6, 10**7)):
        rows = sorted(token_files.read_token_range(spark, work, first, last).collect(), key=lambda r: r.start)
        assert [t for r in rows for t in r.tokens] == everything[first:last]
        assert not rows or rows[0].start == first


def test_repeated_and_missing_ids_stay_apart(spark, tokenizers, work):
    written(spark, tokenizers, work, [(None, "a b"), (None, "a b"), (5, "c"), (5, "c"), (5, None)])
    rows = token_files.read_token_files(spark, work).orderBy("start").collect()
    assert [r.id for r in rows] == [None, None, 5, 5, 5]
    assert [r.start for r in rows] == list(np.cumsum([0, *(r.n_tokens for r in rows)])[:-1])


def test_no_documents_give_no_tokens(spark, tokenizers, work):
    written(spark, tokenizers, work, [])
    assert token_files.read_token_files(spark, work).count() == 0
    assert token_files.read_token_range(spark, work, 0, 10).count() == 0


def test_encodings_and_pruned_reads(spark, tokenizers, work):
    written(spark, tokenizers, work, [(i, f"{i} and some more words") for i in range(3000)])
    columns = {}
    for path in glob.glob(f"{local_path(work)}/documents/*.parquet"):
        group = pq.ParquetFile(path).metadata.row_group(0)
        columns |= {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert all(c.has_offset_index and c.has_column_index for c in columns.values())
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["id"].encodings and "DELTA_BINARY_PACKED" in columns["offset"].encodings
    plan = (token_files.read_token_files(spark, work).where("id = 7").select("id", "start")
            ._jdf.queryExecution().executedPlan().toString())
    assert "EqualTo(id,7)" in plan and "tokens" not in plan
