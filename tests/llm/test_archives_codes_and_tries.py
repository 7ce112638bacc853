"""Vector codes, web archives and conversation tries against plain computations and odd rows. All rows are made up."""

import base64
import gzip
import hashlib
import random
import re

import numpy as np
import pytest

from ledgerline.llm import vector_codes, warc
from ledgerline.llm.conversation_trie import prefix_trie


def plain_codes(rows, places, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    data = np.floor(np.array([v for _, v in sorted(rows)]) * 256).astype(np.int64).reshape(len(rows), places, -1)
    book = data[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distances = ((data[:, :, None] - book[None]) ** 2).sum(3)
        codes = distances.argmin(2)
        if turn < rounds:
            for p in range(places):
                for e in set(codes[:, p]):
                    book[p, e] = data[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    return codes.tolist(), distances.min(2).sum(1).tolist(), book.tolist()


@pytest.mark.parametrize("entries, near", [(8, 1), (8, 3), (40, None), (500, None)])
def test_codes_equal_full_comparison(spark, entries, near):
    rng = np.random.default_rng(entries)
    centres = rng.normal(0, 0.3, (12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(0, 0.05, 8)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(9)] + [(400 + i, [0.0] * 8) for i in range(5)]  # copies and ties
    odd = [(-1, None), (-2, [None] + [0.0] * 7), (-3, [float("nan")] + [0.0] * 7), (-4, [float("-inf")] + [0.0] * 7), (-5, [])]
    df = spark.createDataFrame([(i, v, i % 3 or None, "c") for i, v in rows + odd], "vec_id long, vector array<double>, label int, codes string")
    coded, books = vector_codes.compress(df, parts=4, entries=entries, rounds=4, near=near)
    codes, errors, want = plain_codes(rows, 4, entries, 4)
    got = sorted((r.vec_id, r.codes, r.error) for r in coded.collect())
    assert got == [(i, c, e) for (i, _), c, e in zip(sorted(rows), codes, errors)] and books == want
    totals = {r.label: r.label_error for r in vector_codes.label_errors(coded).collect()}
    assert totals == {str(k) if k else None: sum(e for (i, _), e in zip(sorted(rows), errors) if i % 3 == k) for k in range(3)}


def test_no_vectors_and_unfit_vectors(spark):
    schema = "vec_id long, vector array<float>, label int"
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None, 2)], schema))
    assert coded.isEmpty() and books == []
    with pytest.raises(ValueError, match="cannot be cut"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 5, 2)], schema), parts=2)


def test_archives_give_back_every_page(spark, scratch_dir):
    long = bytes(random.Random(1).choices(range(256), k=3_000_000))
    pages = [(1, "http://a.test/ü\r\nx: y", b"WARC/1.1\r\n\r\n"), (2, None, None), (3, "", b""), (4, "u", long), (10, "u", b"same"), (9, "v", b"same"), (9, "v", b"same"), (11, "w", b"\r\n\r\n")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "record_id long, url string, payload binary, archive string")
    whole = warc.write_archives(df, f"{scratch_dir}/whole", archive_bytes=10)
    new = warc.normalise_archives(whole, f"{scratch_dir}/records")
    found = warc.read_archives(new).collect()
    digest = {i: base64.b32encode(hashlib.sha1(p or b"").digest()).decode() for i, _, p in pages}
    refers = {10: "9", 3: "2"}
    assert sorted((int(r.record_id), r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, r.payload and bytes(r.payload)) for r in found) == sorted(
        (i, "revisit" if i in refers else "response", refers.get(i), digest[i], len(p or b""), None if i in refers else p or b"") for i, _, p in pages
    )
    # Each record is a member of its own: the index tells where.
    one = next(r.archive for r in new.collect() if r.n_records)
    entry = spark.read.json(f"{one}.index.json").first()
    path = re.sub("^file:/+", "/", one)
    with open(path, "rb") as file:
        file.seek(entry.offset)
        assert gzip.decompress(file.read(entry.length)).startswith(b"WARC/1.1\r\n")


def test_small_payloads_are_never_revisits_and_no_pages_give_no_archives(spark, scratch_dir):
    df = spark.createDataFrame([(1, "u", b"ab"), (2, "u", b"ab"), (3, "u", b"abc"), (4, "u", b"abc")], "record_id long, url string, payload binary")
    records = warc.read_archives(warc.normalise_archives(warc.write_archives(df, f"{scratch_dir}/a", least_revisit=3), f"{scratch_dir}/b"))
    assert {r.record_id: r.refers_to for r in records.collect()} == {"1": None, "2": None, "3": None, "4": "3"}
    none = warc.normalise_archives(warc.write_archives(df.limit(0), f"{scratch_dir}/c"), f"{scratch_dir}/d")
    assert warc.read_archives(none).isEmpty()


def test_an_archive_cut_short_is_reported(spark, scratch_dir):
    with gzip.open(f"{scratch_dir}/cut.warc.gz", "wb") as file:
        file.write(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")
    with pytest.raises(Exception, match="ends within a record"):
        warc.normalise_archives(spark.createDataFrame([(f"{scratch_dir}/cut.warc.gz",)], "archive string"), f"{scratch_dir}/new")


TURNS = "conv_id long, turn long, role string, text string, owner string, depth string"


def test_trie_of_branches_copies_and_turnless_conversations(spark):
    long = [(9, t, "user", "x" * 5, "o", "d") for t in range(300)]
    rows = [(c, t, "user", text, "o", "d") for c, texts in {1: "abc", 2: "abd", 3: "abc", 4: "ab", 5: "e"}.items() for t, text in enumerate(texts)]
    rows += [(6, None, None, None, "o", "d"), (6, 0, "user", "a", "o", "d"), (None, 0, "user", "a", "o", "d"), (7, 0, "assistant", "a", "o", "d")]
    turns = spark.createDataFrame(rows + long, TURNS)
    others = spark.createDataFrame([(8,), (8,), (1,)], "conv_id long")
    for block_turns in (1, 2, 50):
        nodes = {(r.conv_id, r.depth): tuple(r)[2:7] for r in prefix_trie(turns, others, block_turns).collect()}
        assert len(nodes) == 1 + 3 + 1 + 1 + 2 + 1 + 300
        # parent, members, children, leaves, saved bytes
        assert nodes[1, 0] == (None, 9, 5, 6, 3 + 3 + 1)
        assert nodes[1, 1] == (1, 4, 1, 2, 3 + 3 + 1) and nodes[1, 2] == (1, 4, 2, 2, 3 + 1)
        assert nodes[1, 3] == (1, 2, 0, 1, 1) and nodes[2, 3] == (1, 1, 0, 1, 0)
        assert nodes[9, 300] == (9, 1, 0, 1, 0) and nodes[9, 1] == (1, 1, 1, 1, 0)


def test_trie_without_turns_is_a_root_or_nothing(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).isEmpty()
    root = prefix_trie(none, spark.createDataFrame([(3,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())]
