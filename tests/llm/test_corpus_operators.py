"""Corpus operators against brute-force versions and exact round trips.

All texts and pages are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopulse.llm import (bpe, exact_dedup, html_extraction, jaccard_join, language_id, license_scan, line_dedup, mixing,
                          quality_rules, token_output)
from geopulse.llm.common import words_of

SCHEMA = "doc_id long, text string, lang string, source string, kept int, row string"  # with clashing names
WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in "bcdfglmnprst" for b in ("ane", "olu", "iri", "ume", "esto")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + (".\n" if rng.random() < 0.08 else "") for _ in range(n))


def odd_rows() -> list[tuple]:
    base = prose(1, 200)
    edited = base.split(" ")
    edited[100] = "changed"
    texts = [base, base, " ".join(edited), prose(2, 200), None, "", "  \n\t ", "one two", "ONE two", "x" * 30_000, prose(3, 20_000),
             "ÀÉ İx é —“quoted”— 中文 'll don't <|endoftext|> a\x00b", " ".join(["again and again"] * 60), prose(4, 60)]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", i, "r") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, base, None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(file):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    t.no_truncation()
    t.no_padding()
    return t


def test_words(spark, docs):
    for text, words in docs.select("text", words_of(F.col("text"))).collect():
        assert words == WORD.findall(text or "")


def test_bpe_equals_library_and_decodes(docs, empty):
    t = tokenizer(bpe.WORD_BPE_FILE)
    rows = bpe.encode_and_decode(docs).collect()
    expected = Counter()
    for i, text, *_ in odd_rows():
        ids = t.encode(text or "", add_special_tokens=False).ids
        expected[i, np.array(ids, "<u4").tobytes(), t.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in rows) == expected
    digests = {(r.doc_id, r.n_tokens, r.ids_sha256) for r in bpe.encoding_digest(docs).collect()}
    assert digests == {(i, len(x) // 4, hashlib.sha256(x).hexdigest()) for i, x, _ in expected}
    assert bpe.encode_and_decode(empty).count() == 0


@pytest.mark.parametrize("ids", [
    [], [0], [7] * 5_000, list(range(3_000)), [2**32 - 1, 0] * 700,
    *[np.where(np.random.default_rng(s).random(4_000) < 0.02, 2**32 - 1, s).tolist() for s in (0, 9)]])
def test_packed_segments(ids):
    ids = np.array(ids, dtype=np.uint32)
    image = token_output.encode_segment(ids)
    assert (token_output.decode_segment(image) == ids).all()
    for a, b in ((0, 1), (1_000, 1_030), (1_024, 2_048), (5, 10_000)):
        assert (token_output.decode_segment(image, a, b) == ids[a:b]).all()


def test_token_table(spark, docs, empty, scratch):
    t = tokenizer(token_output.BYTE_BPE_FILE)
    token_output.write_tokens(docs, f"{scratch}/ids")
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_output.read_tokens(spark, f"{scratch}/ids").collect())
    texts = Counter()
    for i, text, *_ in odd_rows():
        ids = np.array([*t.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        texts[i, len(ids), zlib.crc32(ids)] += 1
    assert Counter((i, n, crc) for _, i, n, crc in got) == texts
    assert [s for s, *_ in got] == np.cumsum([0, *(n for _, _, n, _ in got)])[:-1].tolist()
    order = [-1 if i is None else i for _, i, *_ in got]
    assert order == sorted(order)
    token_output.write_tokens(empty, f"{scratch}/none")
    assert token_output.read_tokens(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("bitmaps", [exact_dedup.FILTER_BITMAPS, 1])
def test_exact_copies(docs, empty, bitmaps):
    groups: dict[str, list] = {}
    for i, text, *_ in odd_rows():
        groups.setdefault(text or "", []).append(i)
    for r in exact_dedup.exact_copies(docs, bitmaps).collect():
        group = groups[r.row.text or ""]
        assert r.group_size == len(group)
        assert r.keep_id == max((i for i in group if i is not None), default=None)
        assert r.text_sha256 == hashlib.sha256((r.row.text or "").encode()).hexdigest()
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(groups)
    assert exact_dedup.exact_copies(empty).count() == 0


def test_quality_ledger(docs, empty):
    def measured(text):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), sum(c in quality_rules.SYMBOLS for c in text or ""), len(lines) - len(set(lines)), len(repeated))

    ledger = quality_rules.rule_ledger(docs).cache()
    for r in ledger.collect():
        m = r.measured
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == measured(r.row.text)
        assert bool(r.failed & 1) == (m.n_words < 50)
        assert bool(r.failed & 2) == (100 * m.n_repeat_words > 50 * m.n_words)
    costs = {r.rule: r for r in quality_rules.ablation(ledger).collect()}
    failed, mask = [r.failed for r in ledger.collect()], quality_rules.policy_mask(quality_rules.DEFAULT_POLICY)
    for i, rule in enumerate(quality_rules.RULES):
        assert costs[rule].failed == sum(bool(f >> i & 1) for f in failed)
        assert costs[rule].failed_alone == sum(f & mask == 1 << i for f in failed)
    assert quality_rules.keep_quality(docs).columns == docs.columns
    assert quality_rules.rule_ledger(empty).count() == 0


@pytest.mark.parametrize("text", [prose(5, 80).upper().replace(" ", "!! "), prose(6, 80).replace(" ", "*** "), prose(7, 80).replace(" ", " | ")])
def test_quality_rejects_junk_and_keeps_prose(spark, text):
    docs = spark.createDataFrame([(1, text), (2, prose(8, 80))], "doc_id long, text string")
    assert [r.doc_id for r in quality_rules.keep_quality(docs).collect()] == [2]


def brute_components(rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("block_rows", [1_000, 5])
def test_near_duplicates(spark, monkeypatch, block_rows):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block_rows)
    rng, rows = random.Random(3), []
    for group in range(6):  # chains and stars of edited copies
        words = prose(100 + group, 120).split(" ")
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
            rows.append((len(rows), " ".join(copy)))
            words = copy if group % 2 else words
    rows += [(len(rows) + k, t) for k, t in enumerate([None, "", " ", "One two", "one TWO", "one two three", prose(9, 300)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == brute_components(rows)


def test_near_duplicates_of_odd_rows(docs, empty):
    found = jaccard_join.near_duplicates(docs).collect()
    assert len(found) == len(odd_rows())
    named = {r.doc_id: r.component_id for r in found}
    assert named[0] == named[1] == named[2] == named[None if None in named else 0] or named[2] == 0
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {1, 2, 8}.isdisjoint(r.doc_id for r in kept.collect())
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_special_tokens_count_as_spelt(spark):
    # Made-up texts with and without the tokenizer's special token.
    texts = ["<|ENDOFTEXT|>", "A<|EndOfText|>B <|endoftext|>C", "Go<|STARTOFTEXT|> <|startoftext|>", "x<|endoftext|><|ENDOFTEXT|>"]
    t = tokenizer(bpe.WORD_BPE_FILE)
    found = bpe.encode_and_decode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in found} == {
        i: t.encode(text, add_special_tokens=False).ids for i, text in enumerate(texts)}


def test_repeated_passages(spark, docs, empty):
    shared = "\n".join(prose(50 + k, 18).replace("\n", " ") for k in range(4))
    rows = [(i, f"{prose(i, 60)}\n{shared}\n{prose(i + 500, 60)}") for i in range(10, 16)] + [(1, prose(1, 300)), (2, "short\nline")]
    found = {r.row.doc_id: r for r in line_dedup.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        repeated = 10 < i < 16
        assert found[i].n_deleted == (4 if repeated else 0)
        assert found[i].text == (text.replace(shared + "\n", "") if repeated else text)
    assert line_dedup.drop_repeated_runs(docs).count() == len(odd_rows())
    assert line_dedup.drop_repeated_runs(empty).count() == 0


def plainly_repeated(rows: list[tuple[int, str]]) -> dict[int, list[int]]:
    """The lines of each text in a run of 50 words or more that also begins at an earlier place, by comparing all runs."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        lines, gone = text.split("\n"), set()
        for a in range(len(lines)):
            runs = [(b, tuple(lines[a:b])) for b in range(a + 1, len(lines) + 1) if len(" ".join(lines[a:b]).split()) >= 50]
            gone.update(k for b, run in runs if run in seen for k in range(a, b))
            seen.update(run for _, run in runs)
        out[i] = sorted(gone)
    return out


@pytest.mark.parametrize("words", [(60, 40), (25, 25, 3, 4), (3, 4, 25, 25), (10,) * 9, (49,), (20, 29)])
def test_repeated_passages_go_to_their_last_line(spark, words):
    line = lambda seed, n: " ".join(prose(seed, n).split())
    shared = [line(700 + k, n) for k, n in enumerate(words)]
    rows = [(i, "\n".join([line(i, 30), *shared, line(i + 40, 8), line(i + 80, 45)])) for i in range(3)]
    rows += [(3, "\n".join([line(3, 9), *shared[1:], *shared, *shared])), (4, "\n".join([line(4, 10)] * 12))]
    found = {r.row.doc_id: r for r in line_dedup.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    gone = plainly_repeated(rows)
    assert gone[1] == (list(range(1, 1 + len(words))) if sum(words) >= 50 else [])
    for i, text in rows:
        assert found[i].text == "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone[i])
        assert found[i].n_deleted == len(gone[i])


def test_words_of_repeated_lines_are_parted_by_any_white_space(spark):
    line = "\t".join(prose(900, 30).split()) + "\n" + "  ".join(prose(901, 19).split())
    texts = [line, f"{line}\tlast", f"{line}\tlast", line]
    found = line_dedup.drop_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.row.doc_id: r.n_deleted for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 0}


def test_licences(spark, docs, empty):
    notices = license_scan.known_notices(spark)
    rows = [(k, f"{prose(k, 40 + k)} {n.notice.upper() if k % 2 else n.notice} {prose(k + 90, 50)}", n.license) for k, n in enumerate(notices.collect())]
    found = {(r.doc_id, r.license) for r in license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string, license string"), notices).collect()}
    assert {(k, name) for k, _, name in rows} <= found
    assert license_scan.find_notices(docs, notices).count() == 0
    assert license_scan.find_notices(empty, notices).count() == 0


def test_any_part_of_a_licence_text_reveals_it(spark):
    """Quotes of 60 words are found if, and only if, they hold nine tenths of a template; most quotes do."""
    texts = {r.license: r.notice.split() for r in license_scan.known_notices(spark).collect() if len(r.notice.split()) > 60}
    rng = random.Random(5)
    quotes = []
    for name, words in texts.items():
        quotes += [(name, " ".join(words[a:a + 60])) for a in (rng.randrange(len(words) - 60) for _ in range(12))]
    rows = [(k, f"{prose(k, 150)} {quote} {prose(k + 1000, 40)}") for k, (_, quote) in enumerate(quotes)]
    found = {(r.doc_id, r.license) for r in license_scan.find_notices(
        spark.createDataFrame(rows, "doc_id long, text string"), license_scan.known_notices(spark)).collect()}

    def shingles(words):
        return [tuple(words[i:i + 3]) for i in range(len(words) - 2)]

    # Plain comparison of each template with each run of shingles of its length.
    known = [(r.license, r.words) for r in license_scan.known_notices(spark).select("license", F.explode(
        license_scan._passages(license_scan._words(F.col("notice")))).alias("words")).collect()]
    whole = {name: set() for name, _ in known}
    for name, words in known:
        whole[name].update(shingles(words))
    plain = set()
    for name, words in known:
        wanted = set(shingles(words))
        if len(words) == 30 and any(len(wanted & other) >= 0.9 * len(wanted) for n, other in whole.items() if n != name):
            continue
        for k, text in rows:
            there = shingles(re.findall(r"[^\W_]+", text.lower()))
            if len(wanted.intersection(there)) >= 0.9 * len(wanted) and any(
                    len(wanted.intersection(there[i:i + len(words) - 2])) >= 0.9 * len(wanted) for i in range(len(there))):
                plain.add((k, name))
    assert found <= plain and len(found) >= 0.99 * len(plain)
    right = sum((k, name) in found for k, (name, _) in enumerate(quotes))
    assert right >= 0.8 * len(quotes), right / len(quotes)


def test_language_models(spark, docs, empty):
    def text(lang, seed):
        rng = random.Random(seed)
        parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "and", "ung"], "cc": ["é", "ou", "x"]}[lang]
        return " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))

    labelled = spark.createDataFrame([(text(lang, s), lang) for lang in ("aa", "bb", "cc") for s in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language_id.learn(labelled)
    # Each context's probabilities sum to at most one, and nearly to one over the known characters.
    characters = model.grams[0]
    for context in (0, ord("k"), ord("a") | ord("k") << 16):
        p = 2.0 ** model.log_probabilities((np.uint64(context) << np.uint64(16)) | characters)
        assert np.allclose(p.sum(axis=0), 1, atol=0.05)
    fresh = spark.createDataFrame([(s, text(lang, 900 + s), lang) for s, lang in enumerate(["aa", "bb", "cc"] * 5)], "doc_id long, text string, lang string")
    found = language_id.identify(fresh, model).join(fresh.select("doc_id", "lang"), "doc_id").collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    by_id = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert [by_id[i].lang_pred for i in (4, 5, 6)] == ["und"] * 3
    signs = spark.createDataFrame([(1, "😀🎉 🚀"), (2, "😀"), (3, "𐐀𐐁 😀")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language_id.identify(signs, model).orderBy("doc_id").collect()] == [True, True, False]
    foreign = spark.createDataFrame([(1, "zzzz qqqq wwww " * 9)], "doc_id long, text string")
    assert not language_id.identify(foreign, model).first().accepted
    assert language_id.identify(docs, language_id.learn(empty)).where("lang_pred <> 'und'").count() == 0


def test_mixing(spark, docs, empty):
    rows = [(i, "x" * (40 + i % 7 * 4), "en" if i % 4 else "de", f"s{i % 3}") for i in range(3_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    total = 12_000
    mixed = mixing.mix(table, [F.lit("d"), table.lang, table.source], {"d/en": 1.0, "d/de": 1.0}, budget=total).cache()
    tokens = {r.p1: r.n for r in mixed.groupBy("leaf.p1").agg(F.sum("n_tokens").alias("n")).collect()}
    assert all(abs(n - total / 2) <= 3 * 16 / 2 for n in tokens.values())  # half a document for each of three sources
    # Both sources are to fill 800 tokens; one has only documents of 1,000.
    uneven = spark.createDataFrame([(i, "x" * (4_000 if i < 5 else 40), "en", "long" if i < 5 else "short") for i in range(505)],
                                   "doc_id long, text string, lang string, source string")
    filled = mixing.mix(uneven, [uneven.lang, uneven.source], {}, budget=1_600)
    assert {r.p1: r.n for r in filled.groupBy("leaf.p1").agg(F.sum("n_tokens").alias("n")).collect()} == {"long": 1_000, "short": 800}
    # German can't fill nine tenths of a large budget; English takes what is left.
    large = mixing.mix(table, [F.lit("d"), table.lang, table.source], {"d/en": 1.0, "d/de": 9.0}, budget=70_000, max_epochs=2).cache()
    taken = {r.p1: r for r in large.groupBy("leaf.p1").agg(F.sum("n_tokens").alias("n"), F.max("epoch").alias("e")).collect()}
    german = sum(-(-len(t) // 4) for _, t, lang, _ in rows if lang == "de")
    assert taken["de"].n == 2 * german and abs(taken["en"].n - min(70_000 - 2 * german, 2 * 3 * german * 1.1)) <= 3_000
    assert large.groupBy("row.doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(empty).count() == 0


def page(i, article, host="a.example"):
    menu = "".join(f"<li><a href='/{k}'>{prose(i * 9 + k, 1)}</a>" for k in range(4))
    return (i, f"https://{host}/{i}", f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul>{menu}</ul></nav>"
            f"<div>Read this site every day</div><div class='ad'>{prose(i + 70, 9)}</div><div>{article}</div><footer>&copy; {i}</footer></body></html>")


def test_page_texts(spark):
    rows = [page(i, f"<h1>Title {i}</h1><p>Fish &amp; <b>chi</b>ps\n  no. {i}<p>Second<br>line {i}" + "<p>more {0}".format(i) * (i % 3)) for i in range(12)]
    rows += [(90, None, None), (91, "x", ""), (92, "https://b.example/", "<article><p>Alone</p><div class='comments'><p>Nice!</p></div></article><p>Teaser"), rows[0]]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in html_extraction.main_texts(docs).collect()}
    for i in range(12):
        assert found[i].text == f"Title {i} Fish & chips no. {i} Second line {i}" + f" more {i}" * (i % 3)
        assert found[i].n_chars == len(found[i].text)
    assert [found[i].text for i in (90, 91, 92)] == ["", "", "Alone"]
    assert html_extraction.main_texts(docs.limit(0)).count() == 0


def test_page_texts_of_a_host_with_several_layouts(spark):
    article = lambda i: "".join(f"<{tag}>{tag} {i} {k}</{tag}>" for k, tag in enumerate(random.Random(i).choices(["p", "h2", "pre"], k=9)))
    text = lambda i: " ".join(re.findall(r">([^<>]+)<", article(i)))
    layouts = [lambda i: f"<div>Read this site every day</div><div>{article(i)}</div>",
               lambda i: f"<table><tr><td>Our other pages<td>{article(i)}</table><ul><li>Call us</ul>",
               lambda i: f"<section><h3>Letters</h3><div>{article(i)}</div><p>Write to us</p></section>"]
    rows = [(i, f"https://c.example/{i}", layouts[0 if i < 40 else 1 if i < 60 else 2](i)) for i in range(75)]
    rows += [(i, f"https://c.example/{i}", "" if i % 2 else None) for i in range(100, 140)]
    found = {r.page_id: r.text for r in html_extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: text(i) if i < 100 else "" for i, _, _ in rows}


def test_names_do_not_cost_a_page_its_article(spark):
    inner = lambda i: f"<h2>Ingredients</h2><p>Recipe {i} with {i} eggs</p>"
    wraps = ['<html class="no-search"><body class="single has-sidebar"><article>{}</article></body></html>',
             '<article class="post comments-open">{}</article>', '<main id="search-results">{}</main>', '<main class="search">{}</main>']
    rows = [(i, "https://d.example/r", wraps[i % 4].format(inner(i)) + '<div class="site-footer">Bye</div>') for i in range(24)]
    found = html_extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Ingredients Recipe {i} with {i} eggs" for i in range(24)}


def test_very_long_pages_are_matched_in_one_pass():
    rng = random.Random(1)
    blocks = [rng.choice([("p", ()), ("h2", ()), ("ul", (("li", ()),)), ("pre", ())]) for _ in range(10_000)]
    score, pairs = html_extraction.match_trees(("div", tuple(blocks)), ("div", tuple(blocks[:4_000] + blocks[4_002:])))
    assert score == len(pairs) and len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(pairs) > 9_000


def test_long_lists_match_similar_blocks_as_short_ones_do():
    def page(n, *more):
        return "div", (("section", (("h2", ()), *more)), ("p", ())) * n

    for n in (2, 150):
        score, pairs = html_extraction.match_trees(page(n), page(n, ("ul", ())))
        assert score == len(pairs) == 1 + 3 * n


def test_tree_matching():
    a = ("div", (("h1", ()), ("p", ()), ("ul", (("li", ()),))))
    b = ("div", (("p", ()), ("table", ()), ("ul", (("li", ()),))))
    assert html_extraction.match_trees(a, b) == (4, [(0, 0), (3, 3), (4, 4), (2, 1)])
    assert html_extraction.match_trees(a, ("p", ())) == (0, [])
