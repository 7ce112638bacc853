"""The text operators against brute force, exact round trips and odd rows. All texts are made up."""

import hashlib
import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import components, decontamination, html_extraction, language_id, line_dedup, paragraph_dedup, piece_tokenizer, quality_rules, repeated_strings, simhash, suffix_tree_lm

SCHEMA = "doc_id bigint, text string, lang string, hash string, fp string, row string, place string"


def prose(seed, words):
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefgh", k=source.randint(2, 7))) for _ in range(words))


def documents(spark, texts):
    """Rows with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "xx", "h", "f", "r", "p") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Copies, shared passages, ties, a repeated row, NULL, empty and very short texts, and a long one."""
    passage, whole = prose(1, 90), prose(2, 120)
    rows = [(1, whole), (2, whole), (3, prose(3, 40) + "\n" + passage + "\n" + prose(4, 30)), (4, passage + "\n" + prose(5, 50)), (5, passage.replace("a", "b", 1) + "\nend")]
    rows += [(6, None), (7, ""), (8, " \n\t "), (9, "É"), (10, "ab " * 900), (11, prose(6, 20_000)), (12, prose(7, 30)), (12, prose(7, 30)), (None, prose(8, 60))]
    return rows


def test_repeated_strings_equal_brute_force(spark, texts):
    found = repeated_strings.remove_repeated_strings(documents(spark, texts), 200).collect()
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(t[a : a + 200] for _, t in data for a in range(len(t) - 199))
    want = []
    for i, t in data:
        keep = bytearray(b"1" * len(t))
        for a in range(len(t) - 199):
            if seen[t[a : a + 200]] > 1:
                keep[a : a + 200] = b"0" * 200
        rest = bytes(c for c, k in zip(t, keep) if k == 49)
        want.append((i, len(t), len(t) - len(rest), sum(map(bool, keep.decode().split("1"))), hashlib.sha256(rest).hexdigest()))
    assert Counter(tuple(r)[:5] for r in found) == Counter(want)


def test_repeated_lines_stay_once(spark, texts):
    left = line_dedup.remove_repeated_lines(documents(spark, texts))
    assert left.columns == [*SCHEMA.replace(",", "").split()[::2], "n_removed_lines", "n_removed_words"]
    text = {r.doc_id: r.text for r in left.collect()}
    assert text[1] == prose(2, 120) and text[2] == "" and text[4] == prose(5, 50) and text[6] is None and text[8] == " \n\t "


def test_a_short_repeated_line_goes_whatever_is_around_it(spark):
    line = prose(50, 9)
    docs = documents(spark, [(i, f"{prose(300 + i, 30)}\n{line}\n{prose(400 + i, 30)}") for i in range(20)])
    found = {r.doc_id: (line in r.text, r.n_removed_lines, r.n_removed_words) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {i: (False, 1, 9) if i else (True, 0, 0) for i in range(20)}


def test_repeated_lines_equal_brute_force(spark):
    """Lines of one to seven words, so that many runs of short lines repeat, too. All made up."""
    source = random.Random(12)
    pool = [prose(40 + i, 1 + i % 7) for i in range(14)] + [""]
    docs = [(i, "\n".join(source.choices(pool, k=source.randint(1, 9)))) for i in range(40)]
    seen, want = set(), {}
    for i, text in docs:
        lines = text.split("\n")
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if len(" ".join(lines[a:b]).split()) >= 5]
        gone = set()
        for a, b in runs:
            run = tuple(lines[a:b])
            gone.update(range(a, b) if run in seen else ())
            seen.add(run)
        want[i] = "\n".join(x for at, x in enumerate(lines) if at not in gone)
    found = line_dedup.remove_repeated_lines(documents(spark, docs), least_words=5).collect()
    assert {r.doc_id: r.text for r in found} == want


def test_fingerprints_and_groups(spark, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    words = prose(2, 120).encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(118)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 118)
    assert found[1].fingerprint == found[2].fingerprint == f"{want:016x}"
    assert [found[i].component_id for i in (1, 2, 6, 7, 8)] == [1, 1, 6, 6, 6]


@pytest.mark.parametrize("bits", [1, 2])
def test_links_connect_what_brute_force_connects(spark, bits):
    source = random.Random(3)
    values = {source.getrandbits(64) for _ in range(60)}
    for value in list(values)[:20]:
        for _ in range(12):
            value ^= 1 << source.randrange(64) | 1 << source.randrange(64)
            values.add(value)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp bigint"), bits)
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    root = {v: v for v in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            for b in signed:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits and root[b] > root[a]:
                    root[b], changed = root[a], True
    assert {v: found.get(v, v) for v in signed} == root


def test_near_copied_paragraphs(spark, texts):
    found = {r.doc_id: r.removed for r in paragraph_dedup.near_copies(documents(spark, texts)).collect()}
    assert found[2] == [0] and found[4] == [0] and found[5] == [0] and found[1] == found[3] == found[6] == []


def similar_paragraphs(docs, similarity=0.8):
    """The lines to remove from each document, by comparing every two paragraphs."""
    lines = [((i, place), x.lower().split()) for i, text in docs for place, x in enumerate(text.split("\n"))]
    lines = [(at, {tuple(w[k : k + 5]) for k in range(len(w) - 4)}) for at, w in lines if len(w) > 4]
    root = list(range(len(lines)))
    for b in range(len(lines)):
        for a in range(b):
            if root[a] != root[b] and len(lines[a][1] & lines[b][1]) >= similarity * len(lines[a][1] | lines[b][1]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: [at[1] for k, (at, _) in enumerate(lines) if at[0] == i and root[k] != k] for i, _ in docs}


@pytest.mark.parametrize("at_once", [1024, 40])
def test_near_copied_paragraphs_equal_brute_force(spark, monkeypatch, at_once):
    """Short lines, exact copies, and a crowd of edited copies of which only some are similar. All made up."""
    monkeypatch.setattr(paragraph_dedup, "_PARAGRAPHS", at_once)
    source, origin = random.Random(9), prose(40, 44).split()
    docs = []
    for i in range(150):
        edited = list(origin)
        for _ in range(source.choice([1, 1, 2])):
            edited[source.choice([0, 1, 2, 20, 30, 41, 42, 43])] = source.choice("xyz")
        docs.append((i, "\n".join([" ".join(edited), prose(300 + i % 70, 5 + i % 3), prose(500 + i, 4), "one two three"])))
    found = {r.doc_id: r.removed for r in paragraph_dedup.near_copies(documents(spark, docs)).collect()}
    assert found == similar_paragraphs(docs)


def test_chains_of_similar_paragraphs_stay_connected(spark):
    """Each paragraph is similar to the one before it, but not to those further back."""
    words, other = prose(30, 60).split(), prose(31, 60).split()
    chain = [(i, " ".join(other[: 2 * i] + words[2 * i :])) for i in range(12)]
    copies = [(20 + i, " ".join([*words[:40], *other[:20], f"x{i}"])) for i in range(50)]
    found = {r.doc_id: r.n_removed for r in paragraph_dedup.near_copies(documents(spark, chain + copies)).collect()}
    assert sorted(i for i, n in found.items() if not n) == [0, 20]


def test_edited_benchmark_items_are_found(spark):
    item = prose(20, 40).split()
    edited = [w if i % 6 else "changed" for i, w in enumerate(item)]
    docs = documents(spark, [(1, prose(21, 50) + " " + " ".join(edited) + " " + prose(22, 50)), (2, prose(23, 200)), (3, None), (4, "")])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, items).collect()] == [(1, 7)]
    assert decontamination.find_contamination(docs, items.where("false")).count() == 0


def test_every_copy_of_one_edited_benchmark_item_is_found(spark):
    """Four scattered words are changed, in the same way in all copies."""
    item = prose(24, 40).split()
    edited = " ".join("changed" if i in (5, 14, 23, 32) else w for i, w in enumerate(item))
    docs = documents(spark, [(i, f"{prose(100 + i, 30)} {edited} {prose(200 + i, 30)}") for i in range(50)])
    items = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    found = decontamination.find_contamination(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 7) for i in range(50)] and all(r.score == 0.85 for r in found)


def best_alignment(item, words):
    """Smith-Waterman score over the whole text, cell by cell, as a share of that of a full copy."""
    above, best = [0] * (len(words) + 1), 0
    for wanted in item:
        row = [0]
        for i, word in enumerate(words):
            row.append(max(0, above[i] + (2 if word == wanted else -1), above[i + 1] - 1, row[i] - 1))
        above, best = row, max(best, *row)
    return best / (2 * len(item))


def test_leaks_equal_full_alignment(spark):
    """Copies with changed, missing and added words, short items, and two texts under one item id. All made up."""
    source = random.Random(4)
    items = [(i, prose(700 + i, 12 + i)) for i in range(8)] + [(7, prose(720, 25)), (8, "solo"), (9, "short pair"), (10, None), (11, "?!")]
    docs = [(100, prose(800, 4000) + " " + items[0][1]), (101, "now a short, pair and solo"), (102, None), (103, ""), (104, items[1][1]), (104, items[1][1])]
    for i in range(40):
        words = source.choice(items[:9])[1].split()
        for _ in range(source.randint(0, 4)):
            at = source.randrange(len(words))
            words[at : at + 1] = source.choice([["other"], [], [words[at], "more"]])
        docs.append((i, f"{prose(900 + i, 20)} {' '.join(words)} {prose(950 + i, 20)}"))
    want = {}
    for i, text in docs:
        for item, wanted in items:
            words = (wanted or "").replace("?!", "").split()
            score = best_alignment(words, (text or "").replace(",", "").split()) if words else 0
            if score >= 0.5:
                want[i, item] = max(score, want.get((i, item), 0))
    for block in (20_000, 3):
        table = spark.createDataFrame(items, "item_id bigint, text string")
        found = decontamination.find_contamination(documents(spark, docs), table, block=block).collect()
        assert {(r.doc_id, r.item_id): r.score for r in found} == want and len(found) == len(want)
    assert decontamination.find_contamination(documents(spark, []), table).isEmpty()


def test_pieces_restore_every_text(spark, texts):
    vocabulary = [bytes([b]) for b in range(256)] + [b"ab", b" ab", b"abc", b" ", b"cd", b"  "]
    tokenizer = piece_tokenizer.PieceTokenizer(vocabulary, [-9.0] * 256 + [-2.0, -1.5, -2.5, -3.0, -2.0, -4.0], list(range(256)))
    assert tokenizer.encode([b"abcd"])[0].tolist() == [257, 260]
    odd = [*texts, (20, "a▁b  \x00 \n"), (21, "  ab")]
    found = piece_tokenizer.encode_documents(documents(spark, odd), tokenizer).collect()
    assert Counter((r.doc_id, r.decoded) for r in found) == Counter((i, t or "") for i, t in odd)


def test_no_other_cut_into_pieces_is_more_probable():
    source = random.Random(3)
    pieces = sorted({("".join(source.choices("abc", k=source.randint(1, 4)))).encode() for _ in range(30)} | {b" ", b" a", b" bc", b"  "})
    scores = [-source.uniform(1, 9) for _ in pieces]
    tokenizer = piece_tokenizer.PieceTokenizer([bytes([b]) for b in range(256)] + pieces, [-9.0] * 256 + scores, list(range(256)))
    chances = dict(zip(pieces, scores))
    for _ in range(200):
        text = "".join(source.choices("abcd ", k=source.randint(1, 14))).encode()
        whole, best = b" " + text, [0.0]
        for end in range(1, len(whole) + 1):
            cuts = [best[a] + chances[whole[a:end]] for a in range(end) if whole[a:end] in chances]
            best.append(max([best[-1] + tokenizer.byte_score, *cuts]))
        found = tokenizer.encode([text])[0].tolist()
        assert abs(sum(tokenizer.byte_score if i < 256 else scores[i - 256] for i in found) - best[-1]) < 1e-6


def test_word_scores_equal_their_formula(spark, texts):
    texts = [(i, t) for i, t in texts if i != 11]
    found = suffix_tree_lm.score_documents(documents(spark, texts), F.coalesce(F.col("doc_id") != 4, F.lit(False)), common_words=5).collect()
    words = [(i, [*(t or "").encode().lower().split(), b"\n"]) for i, t in texts]
    counts = Counter(w for i, text in words if i not in (4, None) for w in text)
    whole = sum(counts.values()) + 0.1 * (len(counts) + 1)
    want = sorted((i or 0, len(text), sum(w in counts for w in text), round(sum(math.log10((counts[w] + 0.1) / whole) for w in text), 6)) for i, text in words)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)


def test_scores_do_not_depend_on_how_many_words_are_sent_to_tasks(spark, texts):
    few, all_words = (
        sorted((r.doc_id or 0, r.n_tokens, round(r.score, 6)) for r in suffix_tree_lm.score_documents(documents(spark, texts), F.coalesce(F.col("doc_id") != 4, F.lit(False)), common_words=n).collect())
        for n in (2, 200_000)
    )
    assert few == all_words


def test_quality_counts_equal_brute_force(spark, texts):
    texts = [*texts, (30, "a b c d e f g h i " * 3 + "#x# \n#x# \n"), (31, "one two three four five six seven eight")]
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    for r in quality_rules.apply_quality_rules(documents(spark, texts), labels).collect():
        text = next(t for i, t in texts if i == r.doc_id) or ""
        words = text.encode().split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert r.word_chars == len(b"".join(words).decode()) and r.n_symbols == sum(c in "#*$%&|<>" for c in text)


def test_a_cutoff_holds_only_where_its_stratum_proves_it(spark):
    """Bad texts are worse everywhere, but what is bad in one stratum is normal in another."""
    rows = [("strict", True, 0.01 * (i % 3)) for i in range(300)] + [("strict", False, 0.3)] * 50
    rows += [("other", True, 0.3)] * 300 + [("other", False, 0.7)] * 50 + [("small", True, 0.0)] * 20 + [("small", False, 0.9)] * 9
    labelled = spark.createDataFrame(rows, "stratum string, good boolean, worst double")
    assert {r.stratum: r.cutoff for r in quality_rules.select_cutoffs(labelled).collect()} == {"strict": 0.25, "other": 0.6}


def test_chosen_cutoffs_rarely_reject_more_than_allowed(spark):
    """400 strata whose good texts lie evenly between 0 and 1: any cutoff below 0.95 rejects too many."""
    source = random.Random(4)
    rows = [(s, good, source.random()) for s in range(400) for good in [True] * 80 + [False] * 5]
    labelled = spark.createDataFrame(rows, "stratum long, good boolean, worst double")
    assert quality_rules.select_cutoffs(labelled, cost=0).isEmpty()


def test_documents_without_rows_or_labels(spark, texts):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality_rules.apply_quality_rules(documents(spark, []), labels).isEmpty()
    judged = quality_rules.apply_quality_rules(documents(spark, texts), labels).collect()
    assert len(judged) == len(texts) and all(r.kept is not r.base_failed for r in judged)


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 15, 40, 3000) for k in (0, 1, n // 30)]
    rows = spark.createDataFrame(cases, "k bigint, n bigint").select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p"))
    for k, n, p in rows.collect():
        if k < 0.05 * n:
            assert p == pytest.approx(sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)), rel=1e-6)


def test_languages_are_told_apart(spark):
    rows = [(i, " ".join(random.Random(i).choices(words, k=30)), lang) for i in range(60) for lang, words in [(("aa", ["kato", "mira", "polu"]), ("bb", ["strng", "wxyz", "qrst"]))[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where("doc_id < 40"))
    odd = docs.where("doc_id >= 40").union(spark.createDataFrame([(90, None, "aa"), (91, "12 !", "aa")], docs.schema))
    for r in language_id.identify(odd, model).collect():
        assert r.lang_pred == ("und" if r.doc_id >= 90 else ("aa", "bb")[r.doc_id % 2]) and 0 <= r.score <= 1
    assert language_id.identify(odd, language_id.train(docs.where("false"))).where("lang_pred != 'und'").count() == 0
    assert language_id.identify(docs.where("false"), model).isEmpty()
    # A very long text, twice, with columns named like those of the result.
    rows = [(1, "strng wxyz qrst " * 40_000, "x", 2.0)] * 2 + [(2, "kato mira", None, None)]
    clash = spark.createDataFrame(rows, "doc_id bigint, text string, lang_pred string, score double")
    assert sorted((r.doc_id, r.lang_pred) for r in language_id.identify(clash, model).collect()) == [(1, "bb"), (1, "bb"), (2, "aa")]


def test_article_text_without_the_page_around_it(spark):
    page = "<html><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>two\n three<p>Four.</article><div class='comments'><p>Nice!</div><script>'</p>'</script><footer>&copy;"
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", ""), (4, "u", "<p")], "page_id bigint, url string, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in html_extraction.extract_text(pages).collect()} == {1: ("A & B\nOne two three\nFour.", 25), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


@pytest.mark.parametrize(
    "page",
    [
        "<script>for(i=0;i<n;i++){f(i);}</script><article><p>{}</article><script>g()</script>",
        "<style>a:after{content:'<!--'}</STYLE ><article><p>{}</article>",
        "<svg><script>if(a<b)c()</script></svg><article><p>{}</article>",
        "<div class='content has-sidebar'><p>{}</div>",
        "<div class='content has-sidebar'><article><p>{}</article><div class='comment-list'><article>Nice!</article></div></div>",
        "<div class='menu'><article><p>{}</article><div class='comments'><article>Nice!</article></div></div>",
        "<p>{}</p><div class='site-footer'><p>Imprint</div><div class='comments'><article>Nice!</article></div>",
    ],
)
def test_scripts_and_wrappers_do_not_hide_the_article(page):
    text = prose(40, 60)
    assert [b[0] for b in html_extraction.text_blocks(page.replace("{}", text)) if not b[3]] == [text]


def test_one_row_of_each_near_duplicate_stays(spark):
    """Rows loaded twice, with and without an id, and a clean text that shares its id with a copy."""
    twice, unnamed, first, clean = (prose(60 + i, 80) for i in range(4))
    docs = documents(spark, [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (2, first), (3, first), (3, clean), (None, first)])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(1, twice), (None, unnamed), (2, first), (3, clean)])


def test_only_the_leaked_text_of_an_id_is_dropped(spark, scratch_dir):
    item, clean = prose(70, 40), prose(71, 80)
    spark.createDataFrame([(7, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = documents(spark, [(1, item), (1, clean), (None, item), (None, clean)])
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(1, clean), (None, clean)])


def test_empty_tables(spark):
    empty = documents(spark, [])
    for operator in (line_dedup.remove_repeated_lines, simhash.near_duplicates, repeated_strings.remove_repeated_strings, paragraph_dedup.near_copies):
        assert operator(empty).count() == 0
    assert suffix_tree_lm.score_documents(empty, F.lit(True)).count() == 0


def test_an_article_keeps_its_references_and_what_follows_them(spark):
    """Paragraphs, a list of linked references and a closing paragraph that ends the page. All made up."""
    first, last = prose(60, 60), prose(61, 50)
    references = [prose(70 + i, 13) for i in range(4)]
    items = "".join(f'<li><a href="/{i}">{x}</a></li>' for i, x in enumerate(references))
    inside = f"<h1>Two words</h1><p>{first}</p><h2>References</h2><ul>{items}</ul><p>{last}</p>"
    related = "<ul><li><a href=a>More</a><li><a href=b>Two words</a><li><a href=c>See all this</a></ul>"
    pages = [(1, f"<body><nav><a href=/>Home</a></nav><article>{inside}</article></body>"), (2, f"<article><p>{first}</p>{related}</article>"), (2, f"<article><p>{first}</p>{related}</article>")]
    pages += [(3, None), (4, ""), (5, "<p>" + f"{first} " * 3000)]
    df = spark.createDataFrame([(i, "u", page, "clash") for i, page in pages], "page_id long, url string, html string, blocks string")
    found = sorted((r.page_id, r.text) for r in html_extraction.extract_text(df).collect())
    whole = "\n".join(["Two words", first, "References", *references, last])
    assert found == [(1, whole), (2, first), (2, first), (3, ""), (4, ""), (5, " ".join([first] * 3000))]
    assert html_extraction.extract_text(df.limit(0)).isEmpty()
