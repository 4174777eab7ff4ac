"""The text operators against brute force, round trips and hand-made rows.  All texts and chats here are made up for the tests."""

import itertools
import json
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lapwise.llm import benchmark_overlap, language, line_templates, near_duplicates, packing, page_text, quality_rules, token_files, tokens, tool_calls, url_rules
from lapwise.llm.components import connected_components
from lapwise.llm.shared import folder, stored

DOCS = "doc_id long, text string, lang string, source string, digest string, line string"
WORDS = [f"{a}{b}{c}" for a, b, c in itertools.product("bdfklm", "aeiou", ["n", "r", "st", ""])]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    rows = []
    for i in range(40):
        w = prose(rng.randint(12, 120)).split()
        rows.append((i, " ".join(w)))
        for k in range(i % 4):  # edited copies, near and far
            v = list(w)
            for _ in range(rng.randint(0, 6)):
                v[rng.randrange(len(v))] = rng.choice(WORDS)
            rows.append((100 + 10 * i + k, " ".join(v)))
    odd = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "One "), (905, "one two"), (None, "a null id"), (None, rows[0][1]),
           (3, rows[3][1]), (3, "another text of the same id"), (906, "« x »\u00a0 \u2003y\n\n\n z  "), (907, prose(30_000))]
    return rows + odd


def test_components_of_paths_and_circles(spark):
    edges = [(5, 6), (6, 7), (7, 8), (8, 5), (1, 9), (9, 1), (3, 3)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(6, 5), (7, 5), (8, 5), (9, 1)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("task_shingles", [1_000_000, 300])
def test_near_duplicates_equal_brute_force(spark, texts, task_shingles):
    sets = [(i, frozenset(tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))) if (w := words(t)) else frozenset()) for i, t in texts]
    root = list(range(len(sets)))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in itertools.combinations(range(len(sets)), 2):
        x, y = sets[a][1], sets[b][1]
        if x and 100 * len(x & y) >= 85 * len(x | y):
            root[find(b)] = find(a)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[find(k)] = min(least.get(find(k), 1 << 60), 1 << 60 if i is None else i)
    expected = Counter((i, len(x), None if (m := least[find(k)]) == 1 << 60 else m) for k, (i, x) in enumerate(sets))
    got = near_duplicates.near_duplicate_groups(table(spark, texts), width=3, percent=85, task_shingles=task_shingles)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(WORDS[:40])
    rows = [(4, text), (2, text), (2, text), (7, text + " end"), (8, " ".join(WORDS[50:90])), (9, None), (10, None)]
    out = near_duplicates.drop_near_duplicates(table(spark, rows))
    assert out.columns == table(spark, []).columns
    assert sorted(r.doc_id for r in out.collect()) == [2, 8, 9, 10]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    return lambda t: own.encode(t or "", add_special_tokens=False).ids


def test_encoder_equals_the_library(tokenizer):
    rng = random.Random(3)
    parts = ["a", "The", " ", "\n", "\t", ".", "'s", "12", "é", "  ", "\r", "\x1c", "\u00a0", "\u2003", "«", "\u3000", "<|endoftext|>", " x"]
    rows = [None, ""] + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(20_000)]
    encode = tokens.Encoder(tokens.read_tokenizer(), room=1 << 15)
    got = [x.tolist() for _, ids, n in encode.encode(pa.array(rows)) for x in np.split(ids, np.cumsum(n)[:-1])]
    assert got == [tokenizer(t) for t in rows]


def test_encoder_takes_a_text_with_more_new_pieces_than_its_table(tokenizer):
    text = " ".join(f"{a}{b}" for a in WORDS for b in WORDS[:20]) + "\n\n x  y\n"
    encode = tokens.Encoder(tokens.read_tokenizer(), room=1 << 10)
    (_, ids, n), = encode.encode(pa.array([text]))
    assert ids.tolist() == tokenizer(text) and n.tolist() == [len(ids)]


def test_token_files_round_trip(spark, texts, tokenizer):
    path = folder(spark, "token-files")
    token_files.write_token_files(table(spark, texts), path, tokens.read_tokenizer(), 2)
    got = sorted(map(tuple, token_files.read_token_files(spark, path).collect()), key=lambda r: r[1])
    expected = Counter((i, len(x) + 1, zlib.crc32(np.array([*x, 2], "<u4").tobytes())) for i, t in texts for x in [tokenizer(t)])
    assert Counter((i, n, c) for i, _, n, c in got) == expected
    assert [r[1] for r in got] == [0, *itertools.accumulate(r[2] for r in got)][:-1]
    assert [r[0] for r in got] == sorted((i for i, _ in texts), key=lambda i: -1 if i is None else i)


def test_packing_places_each_id_once(spark, texts, tokenizer):
    pieces = [r.asDict() for r in packing.pack_documents(table(spark, texts), tokens.read_tokenizer(), window=256, shard_tokens=4000).collect()]
    ids = defaultdict(list)
    for i, t in texts:
        ids[i].append([*tokenizer(t), 1])
    assert sum(p["length"] for p in pieces) == sum(len(x) for v in ids.values() for x in v)
    sequences = defaultdict(list)
    for p in pieces:
        a, b = p["start"], p["start"] + p["length"]
        assert any(len(x) == p["doc_tokens"] and zlib.crc32(np.array(x[a:b], "<u4").tobytes()) == p["ids_crc32"] for x in ids[p["doc_id"]])
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for s in sequences.values():
        s.sort()
        assert [o for o, _ in s] == [0, *itertools.accumulate(n for _, n in s)][:-1]
        total = sum(n for _, n in s)
        assert total <= 256 and total & (total - 1) == 0


def test_packing_puts_related_documents_together(spark):
    about = [" ".join(WORDS[20 * k : 20 * k + 20] * 2) for k in range(4)]
    rows = [(10 * k + j, f"{about[k]} {WORDS[j]}") for j in range(8) for k in range(4)]
    got = defaultdict(Counter)
    for r in packing.pack_documents(table(spark, rows).coalesce(1), tokens.read_tokenizer(), window=512).collect():
        got[r.sequence_id][r.doc_id // 10] += r.length
    assert sum(max(c.values()) for c in got.values()) > 0.7 * sum(sum(c.values()) for c in got.values())


def test_packing_finds_neighbours_in_other_shards(spark):
    rng = random.Random(4)
    about = [rng.sample(WORDS, 12) for _ in range(60)]
    rows = [(100 * j + k, " ".join(rng.sample(about[k], 12) * 4)) for j in range(2) for k in range(60)]
    place = defaultdict(set)
    for r in packing.pack_documents(table(spark, rows).coalesce(1), tokens.read_tokenizer(), window=256, shard_tokens=1000).collect():
        place[r.doc_id].add(r.sequence_id)
    assert sum(bool(place[k] & place[100 + k]) for k in range(60)) >= 45


@pytest.mark.parametrize("pass_documents", [50_000, 20])
def test_neighbours_equal_brute_force(spark, texts, tokenizer, pass_documents):
    rows = [(i, t or "") for i, t in texts if i is not None]
    spec = tokens.read_tokenizer()
    own = tokens.encoder(spec)
    encoded = stored(table(spark, rows).select("doc_id", "text").mapInArrow(packing._encoded(spark.sparkContext.broadcast(spec), 1), "doc_id long, ids binary, row long"), "encoded")
    ids = {r.row: (r.doc_id, np.frombuffer(r.ids, own.dtype)) for r in encoded.collect()}
    mean = np.mean([len(x) for _, x in ids.values()])
    stats = spark.sparkContext.broadcast((np.ones(len(own.opens)), (len(ids), mean)))

    def words_of(x):
        edges = [0, *(k for k in range(1, len(x) - 1) if own.opens[x[k]]), len(x) - 1]
        return Counter(tuple(x[a:b]) for a, b in itertools.pairwise(edges) if a < b)

    bags = {row: words_of(x) for row, (_, x) in ids.items()}
    holders = Counter(w for bag in bags.values() for w in bag)
    got = defaultdict(list)
    for r in packing.corpus_links(encoded, stats, own.dtype, own.opens, every=3, query_terms=10**6, links=5, pass_documents=pass_documents).collect():
        got[r.row].append(r.score)
    for row, bag in bags.items():
        weight = {w: np.log(1 + (len(ids) - holders[w] + 0.5) / (holders[w] + 0.5)) for w in bag}
        score = lambda other: sum(v * (n := bags[other][w]) * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(ids[other][1]) / mean)) for w, v in weight.items() if w in bags[other])
        best = sorted((s for other in bags if other != row and (s := score(other)) > 0), reverse=True)[:5] if ids[row][0] % 3 == 0 else []
        assert np.allclose(sorted(got[row], reverse=True), best)


def test_tiling_finds_reordered_passages(spark):
    hashed = lambda t: np.array([zlib.crc32(x.encode()) + 1 for x in t.split()], np.uint64)
    assert benchmark_overlap.tile(hashed("a b c d e f g h i j"), hashed("x f g h i j y a b c d e"), 5) == [5, 5]
    assert benchmark_overlap.tile(hashed("a a a a a a"), hashed("a a a a"), 3) == [4]
    item, other = " ".join(WORDS[:30]), " ".join(WORDS[40:80])
    halves = f"{other} {' '.join(WORDS[15:30])} {other} {' '.join(WORDS[:15])}"
    docs = table(spark, [(1, other), (2, f"{other}\n{item.upper()} x"), (3, halves), (4, " ".join(WORDS[:12])), (5, None), (6, ""), (None, item), (2, other), (7, "few words")])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "few words"), (4, item)], "item_id long, text string")
    got = Counter((r.doc_id, r.item_id) for r in benchmark_overlap.find_benchmark_items(docs, benchmark).collect())
    assert got == Counter([(i, k) for i in (2, 3, None) for k in (1, 4)] + [(7, 3)])
    left = benchmark_overlap.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and Counter(r.doc_id for r in left.collect()) == Counter([1, 2, 4, 5, 6])


def test_lines_of_one_template_stay_once(spark):
    rows = [(1, "Published on 3 May 2020 by staff\nfirst text with words\nshort"), (2, "second text with words\nPublished on 14 May 2021 by staff\nshort"),
            (3, "Published on 14 May 2021 by staff"), (4, "own line here\nown line here"), (5, None), (6, ""), (None, "first text with words\nx"), (1, "another text of this id")]
    got = Counter((r.doc_id, r.text, r.n_dropped_lines) for r in line_templates.drop_recurring_lines(table(spark, rows)).collect())
    expected = [(1, rows[0][1], 0), (2, "second text with words\nshort", 1), (3, "", 1), (4, rows[3][1], 0), (5, None, 0), (6, "", 0), (None, "x", 1), (1, rows[7][1], 0)]
    assert got == Counter(expected)
    shared = " ".join(WORDS[:60])
    out = line_templates.drop_recurring_lines(table(spark, [(1, shared), (2, "a b c\n" + shared.replace(WORDS[30], "other"))])).collect()
    assert {r.doc_id: r.n_dropped_lines for r in out} == {1: 0, 2: 1}


def test_short_lines_need_three_quarters_of_their_words(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d g h"), (3, "a b c d e h"), (4, "a b c d e f"), (5, "k l m n o p q r"), (6, "k l m n o p q x"), (7, "k l m n o p y z")]
    out = {r.doc_id: r.n_dropped_lines for r in line_templates.drop_recurring_lines(table(spark, rows)).collect()}
    assert out == {1: 0, 2: 0, 3: 0, 4: 1, 5: 0, 6: 1, 7: 0}


def test_rows_of_figures_are_no_templates(spark):
    rows = [(1, "12 15 19\nTotal 3 4 5"), (2, "7 8 3\nTotal 3 4 6"), (3, "3.1 2 x9\nPage 4 of 9"), (4, "12 15 19\nPage 5 of 9")]
    docs = spark.createDataFrame([(i, t, "a", 5) for i, t in rows], "doc_id long, text string, gone string, n_dropped_lines int")
    out = line_templates.drop_recurring_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: (r.text, r.gone, r.n_dropped_lines) for r in out.collect()} == {1: (rows[0][1], "a", 0), 2: (rows[1][1], "a", 0), 3: (rows[2][1], "a", 0), 4: ("", "a", 2)}


def test_dropped_lines_equal_brute_force(spark):
    rng = random.Random(11)
    stock = [[rng.choice(WORDS[:6]) for _ in range(rng.randint(2, 14))] for _ in range(12)]

    def line():
        out = list(rng.choice(stock))
        for _ in range(rng.randint(0, 3)):
            out[rng.randrange(len(out))] = rng.choice([*WORDS[:3], str(rng.randrange(50)), "x7"])
        return " ".join(out)

    rows = [(i, "\n".join(line() for _ in range(rng.randint(1, 6)))) for i in range(80)]

    def parsed(text):
        w = text.split()
        digits = [bool(re.search("[0-9]", x)) for x in w]
        w = ["#" if d and 2 * sum(digits) <= len(w) else x for x, d in zip(w, digits, strict=True)]
        rest = max(0, len(w) - 4)
        parts = [tuple(w[4 + rest * k // 8 : 4 + rest * (k + 1) // 8]) for k in range(8)]
        return len(w), w[:4], [x for x in parts if x]

    def same(a, b):
        return a[:2] == b[:2] and sum(x == y for x, y in zip(a[2], b[2], strict=True)) >= -(-6 * len(a[2]) // 8)

    lines = [(i, parsed(x)) for i, t in rows for x in t.split("\n")]
    expected = {i: sum(len(x.split()) >= 3 and any(j < i and same(parsed(x), other) for j, other in lines) for x in t.split("\n")) for i, t in rows}
    assert sum(expected.values()) > 50
    assert {r.doc_id: r.n_dropped_lines for r in line_templates.drop_recurring_lines(table(spark, rows)).collect()} == expected


def test_a_leaf_holds_several_templates(spark):
    line = lambda k, name: " ".join([*WORDS[:4], *WORDS[k : k + 5], name, *WORDS[k + 5 : k + 10]])
    rows = [(10 * k + j, line(k, name)) for k in (10, 30, 50) for j, name in enumerate(["ann", "bob", "cleo"])] + [(900 + j, line(10, "ann")) for j in range(5)]
    out = {r.doc_id: r.n_dropped_lines for r in line_templates.drop_recurring_lines(table(spark, rows)).collect()}
    assert [i for i, n in sorted(out.items()) if not n] == [100, 300, 500]


def test_text_statistics_equal_brute_force(spark, texts):
    rows = [*texts, (950, "a b c d e " * 4), (951, "x\nx\n \n\ny # x\nx"), (952, "a b c d e f a b c d e")]

    def expected(t):
        w, seen = re.findall(r"[^\x20\x09-\x0D]+", t or ""), Counter()
        runs = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        seen.update(runs)
        lines = [x for x in (t or "").split("\n") if words(x)]
        twice = {k + j for k, r in enumerate(runs) if seen[r] > 1 for j in range(5)}
        return len(w), sum(map(len, w)), sum((t or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(twice)

    got = quality_rules.text_statistics(table(spark, rows)).drop("copy").collect()
    assert Counter(map(tuple, got)) == Counter((i, *expected(t)) for i, t in rows)


def test_learned_rules_find_bad_documents(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(WORDS) + ("###" if i % 4 == 0 else "") for _ in range(30))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(300)] + [(None, 0, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    out = quality_rules.judge_quality(table(spark, rows), labels).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in out)
    assert quality_rules.keep_good(table(spark, rows), labels).count() == 300
    assert all(r.kept for r in quality_rules.judge_quality(table(spark, rows), labels.limit(0)).collect())


def test_held_out_languages(spark):
    rng = random.Random(2)
    kinds = {"aa": ["ta", "ka", "ra", "na"], "bb": ["sch", "ung", "der", "ein"], "cc": ["ció", "que", "los", "ón"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(20)), k) for i in range(240) for k in [sorted(kinds)[i % 3]]]
    rows += [(900, None, "aa"), (901, "123 !", "bb"), (None, "taka", "aa"), (902, "schung", None)]
    out = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    held = [(out[i].lang_pred, k) for i, _, k in rows[:240] if out[i].held_out]
    assert all(out[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, _, _ in rows[:240])
    assert len(held) > 50 and sum(a == b for a, b in held) >= 0.95 * len(held)
    assert out[900].lang_pred == out[901].lang_pred == "und" and out[902].lang_pred == "bb"


def test_url_rules_longest_wins_and_mined_rules_decide_the_rest(spark):
    rules = [("allow", "org/"), ("block", "a.org/es/"), ("block", "com/de/")]
    rows = [(1, "https://www.A.org/es/1?x=//y"), (2, "http://b.org/es/1"), (3, "http://a.org"), (4, None), (5, "no scheme"), (6, "http://nota.org/es/"), (7, "x://y.net/ads/5")]
    rows += [(100 + i, f"http://h{i}.com/de/{i}?ad=1") for i in range(60)] + [(200 + i, f"http://h{i}.org/en/{i}") for i in range(60)]
    rows += [(300, "http://z.net/de/7?ad=2"), (301, "http://z.net/en/7")]
    out = {r.page_id: r for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [(out[i].host, out[i].path, out[i].rule, out[i].verdict) for i in range(1, 7)] == [
        ("www.a.org", "/es/1", "a.org/es/", "block"), ("b.org", "/es/1", "org/", "allow"), ("a.org", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("nota.org", "/es/", "org/", "allow")]
    assert (out[300].verdict, out[301].verdict) == ("block", "allow")
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_mined_url_rules_see_deep_path_parts(spark):
    rows = [(i, f"http://h{i}.{'com' if i % 2 else 'org'}/a/b/c/{'x/' * (i % 3)}{'ads' if i % 2 else 'news'}") for i in range(80)] + [(100, "http://z.net/a/b/c/d/ads"), (101, "http://z.net/a/b/c/d/news")]
    rules = [("allow", f"h{i}.org/") for i in range(0, 80, 2)] + [("block", f"h{i}.com/") for i in range(1, 80, 2)]
    out = {r.page_id: r.verdict for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert (out[100], out[101]) == ("block", "allow")


def test_url_tokens_that_come_together_are_one_item(spark):
    keys = "&".join(f"k{i}=1" for i in range(40))  # 2 ** 40 combinations
    rows = [(i, f"http://h{i}.com/de/{i}?{keys}") for i in range(60)] + [(100 + i, f"http://h{i}.org/en/{i}") for i in range(60)]
    rows += [(300, "http://z.net/x/7?k9=5"), (301, "http://z.net/en/7"), (302, "http://z.net/x")]
    out = {r.page_id: r.verdict for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), [("block", "com/"), ("allow", "org/")], otherwise="none").collect()}
    assert len(out) == len(rows) and (out[300], out[301], out[302]) == ("block", "allow", "none")


def test_main_text_of_pages():
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar"><nav><ul><li><a href=/>Home</a></ul></nav><div class="ad">Buy</div>'
            "<article><header><h1>A  title</h1></header><p>First &amp; <b>bold</b>\n text<br>more<p>Second.<div class=comments><p>Nice!</div><p>End</p></article><aside>x</aside><footer>&copy;</footer>")
    assert page_text.main_text(page) == "A title\nFirst & bold text more\nSecond.\nEnd"
    long = "This sentence is long enough to be a part of the text. " * 3
    plain = f"<div><a href=/a>One</a> <a href=/b>Two</a></div><div>{long}</div><div>Short.</div><div>{long}</div><div><a href=/c>Three</a></div>"
    assert page_text.main_text(plain) == f"{long.strip()}\nShort.\n{long.strip()}"
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p") == ""


def test_main_text_reaches_over_nested_articles():
    long = "This sentence is long enough to be a part of the text. " * 3
    page = f"<main><p>{long}1</p><article><p>{long}2</p></article><p>{long}3</p><div class=comments><article><p>{long}4</p></article><p>{long}5</p></div><p>End</p></main><p>{long}6</p>"
    assert page_text.main_text(page).split("\n") == [*(f"{long}{k}" for k in (1, 2, 3)), "End", f"{long}6"]
    two = f"<article><p>{long}1</p></article><article><p>{long}2</p></article>"
    assert page_text.main_text(two).split("\n") == [f"{long}1", f"{long}2"]


def test_main_text_goes_on_after_a_gap():
    long = "This sentence is long enough to be a part of the text. " * 3
    link = "<p><a href=/a>A paragraph that is one link</a></p>"
    gaps = [link, "<p>One.</p>" * 5, "<p>Cell</p>" * 20, link * 2 + "<p>See</p>"]
    for gap in gaps:
        text = page_text.main_text(f"<div>{link * 5}</div><p>{long}1</p>{gap}<p>{long}2</p>{long}3<div>{link * 5}</div>").split("\n")
        assert (text[0], text[-2], text[-1], len(text)) == (f"{long}1", f"{long}2", f"{long}3", 3 + gap.count("<p>"))
    assert page_text.main_text(f"<p>{long}1</p>{link * 6}<p>{long}2</p>").split("\n") == [f"{long}1", f"{long}2"]


def test_main_text_keeps_sections_with_misleading_names_and_formulas():
    long = "This sentence is long enough to be a part of the text. " * 3
    page = (f'<article><p>{long}1</p><section class="related-work"><p>{long}2</p></section><div id="search-algorithms"><p>{long}3</p></div>'
            f'<p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding="tex">x=2</annotation></math> holds.</p>'
            f'<div class="related-articles"><p>{long}4</p></div><div class="big siteFooter"><p>{long}5</p></div><div id="user-comments"><p>{long}6</p></div></article>')
    assert page_text.main_text(page).split("\n") == [f"{long}1", f"{long}2", f"{long}3", "Here x=2 holds."]
    assert page_text.main_text(f"<form><nav>Menu</nav><p>{long}1</p></form>") == f"{long}1"


def test_main_text_ends_before_notices_without_a_name():
    long = "This sentence is long enough to be a part of the text. " * 3
    notice = "© 2020 A company that owns all of these pages and a good deal more of them. All rights reserved."
    advert = "Buy two of our very good bicycles today and pay only for one of them, in all of our shops!"
    article = f"<article><p>{long}1</p><p>Short.</p></article>"
    for page in (f"<h1>Title</h1><div>{advert}</div>{article}<div>{advert}</div><div>{notice}</div>", f"<h1>Title</h1>{article}<div>{notice}</div>"):
        assert page_text.main_text(page).split("\n") == ["Title", f"{long}1", "Short."]
    assert page_text.main_text(f"{article}<div>{advert}</div>{article}").split("\n") == [f"{long}1", "Short."] * 2
    assert page_text.main_text(f"<p>{long}1</p><p>End.</p><div>{notice}</div>").split("\n") == [f"{long}1", "End."]


def test_main_text_of_a_table_of_pages(spark):
    long = "This sentence is long enough to be a part of the text. " * 3
    rows = [(1, "u", f"<nav>Menu</nav><p>{long}é&lt;</p>", "x"), (2, None, None, "x"), (2, None, None, "x"), (3, "v", "", None), (None, "w", f"<p>{long * 20_000}</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = Counter(map(tuple, page_text.extract_main_text(pages).collect()))
    assert out == Counter([(1, "u", f"{long}é<", len(long) + 2), (2, None, "", 0), (2, None, "", 0), (3, "v", "", 0), (None, "w", (long * 20_000).strip(), 20_000 * len(long) - 1)])
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    call = lambda *c: json.dumps({"tool_calls": [{"id": i, "name": n, "arguments": a} for i, n, a in c]})
    answer = lambda i, x: json.dumps({"tool_call_id": i, "content": x})
    rows = [(1, 0, "user", "hello"), (1, 1, "assistant", call(("b", "add", {"y": {"$ref": "a"}, "x": 1}), ("a", "add", {"y": 2, "x": 1}))),
            (1, 2, "tool", answer("a", {"z": 1, "b": [2, None]})), (1, 3, "tool", answer("a", 9)), (1, 4, "tool", answer("none", 1)),
            (2, 1, "assistant", call(("c", "add", {"x": "one", "w": 1}), ("d", "gone", {}), ("e", "add", {"x": 1, "y": {"$ref": "f"}}), ("f", "add", {"x": 1, "y": {"$ref": "e"}}))),
            (3, 1, "assistant", None), (3, 2, "assistant", "plain {text"), (None, 1, "assistant", call(("a", "add", {})))]
    tools = spark.createDataFrame([("add", '{"properties":{"x":{"type":"integer"},"y":{"type":"integer"}},"required":["x","y"]}')], "name string, schema string")
    out = {(r.conv_id, r.id): r for r in tool_calls.link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tools).collect()}
    assert len(out) == 6
    assert (out[1, "a"].level, out[1, "a"].status, out[1, "b"].level, out[1, "b"].status) == (0, "answered", 1, "open")
    assert out[1, "a"].json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":{"b":[2,null],"z":1}}'
    assert out[2, "c"].errors == ["w: unknown", "x: not integer", "y: missing"] and out[2, "d"].errors == ["unknown tool"]
    assert out[2, "e"].level is None and out[2, "e"].status == "invalid"


def test_tool_arguments_are_checked_in_depth(spark):
    schema = {"type": "object", "required": ["unit"], "properties": {
        "unit": {"type": "string", "enum": ["km", "mi"]}, "size": {"type": ["integer", "null"]}, "free": {"type": "object"},
        "place": {"type": "object", "required": ["city"], "properties": {"city": {"type": "string"}, "spots": {"type": "array", "items": {"type": "object", "properties": {"x": {"type": "number"}}}}}}}}
    good = {"unit": "km", "size": None, "free": {"any": 1}, "place": {"city": "B", "spots": [{"x": 1}, {"x": 1.5}]}}
    bad = {"unit": "m", "size": "1", "place": {"spots": [{"x": 1}, {"x": "1", "z": 0}], "town": "B"}}
    name = 'a "quoted" \\ id'
    calls = [(name, good), ("b", bad), ("c", {"unit": {"$ref": name}}), ("d", {"unit": "km", "free": {"text": '{"$ref":"none"}'}}), ("e", [1]), ("f", {"unit": "km", "free": {"text": "long " * 200_000}})]
    text = json.dumps({"tool_calls": [{"id": i, "name": "go", "arguments": a} for i, a in calls]})
    messages = spark.createDataFrame([(1, 1, "assistant", text, "x")] * 2, "conv_id long, turn long, role string, text string, name string")
    tools = spark.createDataFrame([("go", json.dumps(schema))], "name string, schema string")
    out = {r.id: r for r in tool_calls.link_tool_calls(messages, tools).collect()}
    assert len(out) == len(calls) and [out[i].errors for i in (name, "c", "d", "f")] == [[]] * 4 and out["c"].level == 1
    assert out["b"].errors == ["place.city: missing", "place.spots.1.x: not number", "place.spots.1.z: unknown", "place.town: unknown", "size: not integer or null", "unit: not in enum"]
    assert out["e"].errors == ["arguments are no object"] and json.loads(out["b"].json)["arguments"] == bad
    assert tool_calls.link_tool_calls(messages.limit(0), tools).count() == 0


def test_empty_tables(spark):
    docs = table(spark, [])
    benchmark, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = folder(spark, "token-files")
    token_files.write_token_files(docs, path, tokens.read_tokenizer(), 2)
    for out in (near_duplicates.near_duplicate_groups(docs), benchmark_overlap.find_benchmark_items(docs, benchmark), line_templates.drop_recurring_lines(docs),
                quality_rules.judge_quality(docs, labels), language.identify_languages(docs), packing.pack_documents(docs, tokens.read_tokenizer()), token_files.read_token_files(spark, path)):
        assert out.count() == 0


def test_no_search_task_takes_a_growing_part_of_the_index():
    for entries in (0, 10**6, 10**9, 10**11):
        tasks = packing.search_tasks(entries, 8)
        assert tasks >= 8 and entries <= tasks * 4 * packing.SHARD_ENTRIES


def test_workers_free_the_encoder_before_they_search(monkeypatch):
    monkeypatch.setattr(tokens, "_READY", {"a tokenizer": object()})
    list(packing._frequencies(np.dtype("<u2"), 4)(iter([])))
    assert not tokens._READY


def test_word_counts_of_an_index_in_many_pieces_come_from_few_tasks(spark):
    """Three documents in six pieces of the index: word 0 is in all, word 2 in one."""
    pieces = [(np.array(words, np.int32).tobytes(),) for words in ([0], [0, 2], [], [0], [], [])]
    index = spark.createDataFrame(spark.sparkContext.parallelize(pieces, 6), "words binary")
    counts = packing.holders_of(index, 3, 2)
    assert {r["word"]: r["docs"] for r in counts.collect()} == {0: 3, 2: 1}
    assert "Coalesce 2" in counts._jdf.queryExecution().executedPlan().toString()


def test_a_token_counts_once_for_each_document():
    ids = [np.array(x, "<u2").tobytes() for x in ([1, 1, 2, 1], [2], [])]
    (found,) = packing._frequencies(np.dtype("<u2"), 4)(iter([pa.RecordBatch.from_arrays([pa.array(ids)], ["ids"])]))
    assert found.to_pydict() == {"token": [1, 2], "docs": [1, 2]}


def test_new_pieces_of_all_kinds_get_the_ids_of_the_library():
    """Made-up texts in which plain words, runs of white space and other scripts are new at once; a second pass finds them in the table."""
    encode = tokens.Encoder(tokens.read_tokenizer())
    texts = ["zq1 zq2\nzq3  zq4\t zq5 \n", "　zq6 ézq7 zq1", "", None, "zq8"]
    expected = [encode.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        found = [x for _, ids, sizes in encode.encode(pa.array(texts)) for x in np.split(ids, np.cumsum(sizes)[:-1])]
        assert [x.tolist() for x in found] == expected
    assert encode.pieces == np.count_nonzero(encode.keys)
