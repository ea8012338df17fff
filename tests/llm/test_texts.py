"""Near-duplicates, benchmark overlaps, languages, scores, secrets, pages and codes."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from onsetkit.llm import language_model
from onsetkit.llm.decontamination import MASKED_WORDS, MASKS, SIMILARITY, overlaps, short_masks
from onsetkit.llm.hamming_search import nearest
from onsetkit.llm.html_extraction import extract_text
from onsetkit.llm.language_id import identify, learn
from onsetkit.llm.language_model import score_documents
from onsetkit.llm.near_dedup import near_duplicates, rows_per_band
from onsetkit.llm.secret_scan import find_secrets

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 7))) for _ in range(400)]


def text(n):
    return " ".join(RNG.choices(WORDS, k=n))


def test_near_duplicates_match_all_pairs(docs):
    base = text(150)
    texts = [None, "", " \n", "two words", "Two  words", *[text(60) for _ in range(10)]]
    for edits in range(40):  # made up copies with up to four changed words
        words = base.split()
        for _ in range(edits % 5):
            words[RNG.randrange(150)] = f"new{RNG.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    out = {r.doc_id: r for r in near_duplicates(docs(texts)).collect()}
    assert [out[i].component_id for i in range(len(texts))] == group
    assert [out[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates(docs([])).count() == 0


def test_near_duplicates_of_heavily_edited_copies(docs):
    """Most copies are linked with a few others only, not with the one that all stem from."""
    texts = []
    for length in (40, 90, 160):
        words = text(length).split()
        for _ in range(45):  # made up copies, some of them copies of earlier copies
            copy = list(words if RNG.random() < 0.5 or not texts else RNG.choice(texts).split())
            for _ in range(RNG.randrange(1, 2 + length // 30)):
                copy[RNG.randrange(len(copy))] = RNG.choice([RNG.choice(WORDS), f"new{RNG.randrange(10**6)}"])
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert 5 < len(set(group)) < len(texts)
    out = {r.doc_id: r.component_id for r in near_duplicates(docs(texts), 80).collect()}
    assert [out[i] for i in range(len(texts))] == group


def test_overlaps_survive_replaced_words(spark, docs):
    items = [text(40), text(15), "three short words", None]
    words = items[0].upper().split()
    words[3::7] = ["other"] * len(words[3::7])
    texts = [text(80), f"{text(50)} {' '.join(words)}, {text(50)}", f"{items[1]}.", "Three short words!", None, ""]
    benchmark = docs(items).withColumnRenamed("doc_id", "item_id")
    found = {(r.doc_id, r.item_id) for r in overlaps(docs([*texts, *[text(100) for _ in range(20)]]), benchmark).collect()}
    assert found == {(1, 0), (2, 1), (3, 2)}
    assert overlaps(docs(texts), benchmark.limit(0)).count() == 0


def test_overlaps_of_short_items_and_scripts_without_spaces(spark, docs):
    items = ["three short words", "光合作用是植物利用陽光製造養分的過程", "何ですか"]
    texts = [f"{text(30)} Three short, words {text(30)}", "我們知道光合作用是植物利用日光製造養分的過程。", "これは何ですか？", "three words short", "我們知道"]
    found = overlaps(docs(texts), docs(items).withColumnRenamed("doc_id", "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}


def test_languages_of_unseen_texts(spark):
    say = {"aa": "bado kime tulu sapo rine", "bb": "schrunk plotz vergt knast drimpf"}
    make = lambda lang, n: " ".join(RNG.choices(say[lang].split(), k=n))
    known = spark.createDataFrame([(i, make(lang, 30), lang) for i in range(40) for lang in say] + [(99, "x", None)], "doc_id long, text string, lang string")
    model = learn(known)
    texts = [make("aa", 20), make("bb", 1), make("aa", 60) + " " + make("bb", 20), None, "", "123 !?"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r for r in identify(rows, model).orderBy("doc_id").collect()]
    assert [r.lang_pred for r in out] == ["aa", "bb", "aa", "und", "und", "und"]
    assert 0.65 < out[2].score < 0.85 and all(0 <= r.score <= 1 for r in out)
    assert {r.lang_pred for r in identify(rows, learn(known.limit(0))).collect()} == {"und"}


def test_scores_of_unseen_texts(docs):
    sets = [WORDS[:40], WORDS[40:80]]
    texts = [" ".join(RNG.choices(sets[i % 2], k=2000)) for i in range(400)] + [None, "never seen"]
    out = {r.doc_id: r for r in score_documents(docs(texts), F.col("doc_id") % 5 != 0).collect()}
    counts, n = {}, 0
    for i, t in enumerate(texts):
        for w in [*(t or "").split(), None] if i % 5 else []:
            counts[w], n = counts.get(w, 0) + 1, n + 1
    for i, t in enumerate(texts):
        tokens = [*(t or "").split(), None]
        base = sum(math.log10((counts.get(w, 0) + 1) / (n + len(counts) + 1)) for w in tokens)
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
        assert abs(out[i].base_score - base) < 1e-6 * abs(base)
    unseen = range(0, 400, 5)
    assert sum(out[i].score for i in unseen) > sum(out[i].base_score for i in unseen)


def test_scores_depend_on_the_corpus_and_not_on_its_partitions(docs, monkeypatch):
    monkeypatch.setattr(language_model, "PORTION", 1 << 14)
    sets = [WORDS[:40], WORDS[40:80]]
    table = docs([" ".join(RNG.choices(sets[i % 2], k=500)) for i in range(200)])
    one, many = ({r.doc_id: r.score for r in score_documents(table.repartition(n), F.col("doc_id") % 5 != 0).collect()} for n in (1, 40))
    assert all(abs(one[i] - many[i]) < 1e-4 * abs(one[i]) for i in one)
    rounds = [language_model._schedule(tokens << 14)[0] for tokens in (0, 1, 10, 100, 10_000, 100_000)]
    assert rounds[:2] == [1, 1] and rounds[1:] == sorted(set(rounds[1:])) and rounds[-1] > 9 * rounds[-2]


def test_secrets_and_ordinary_words(docs):
    # Invented credentials.
    hidden = "q7ZkP0vWm3XtR9aLc5YbN2dJ8sHf1GuE"
    texts = [f"é Password: 'hunter22' and {hidden}", "password: token: abcdefgh", "f0" * 12, "AKIA" + "Q1" * 8, "pneumonoultramicroscopicsilicovolcanoconiosis " * 30, None, ""]
    out = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(docs(texts)).collect()}
    assert out[0] == [(0, 2, 21), (3, 27, 59)]
    assert out[1] == [] and (2, 0, 24) in out[2] and (1, 0, 20) in out[3]
    assert out[4] == out[5] == out[6] == []


def test_templates_are_cut_from_pages_without_an_article(spark):
    page = lambda i: f"<body><div>Our <b>site</b> of things</div><div><p>Text {i} &amp;\n more<p>End {i}</div><footer>x</footer></body>"
    marked = '<nav>Menu</nav><article><h1>Title</h1><p>One<br>two</p><div class="comments"><p>Nice</p></div></article><p>Other</p>'
    rows = [(i, "http://a.example/x", page(i)) for i in range(8)] + [(8, "http://b.example/", marked), (9, None, None), (10, "", "<p>open <script>no</p>")]
    out = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(out[i] == f"Text {i} & more\nEnd {i}" for i in range(8))
    assert (out[8], out[9], out[10]) == ("Title\nOne two", "", "open")


def test_templates_of_a_section_are_cut_on_a_large_site(spark):
    box = lambda i: "<div>More news</div>" if i < 10 else "<div>Of all parts</div>" if i % 5 == 0 else ""
    rows = [(i, f"http://a.example/{'news' if i < 10 else f'part{i}'}/{i}", f"<p>Text {i}</p>{box(i)}") for i in range(600)]
    out = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {i: f"Text {i}" for i in range(600)}


def test_names_of_elements_rule_out_containers_only(spark):
    page = ('<article class="post widget"><h2 id="share-prices">Prices</h2><section id="search-algorithms" class="topic-search-trees"><p class="notice">Trees</p></section>'
            '<article class="comment"><p>Nice</p></article><div class="comment-list">Me too</div><div data-class="ad">End</div></article>')
    out = extract_text(spark.createDataFrame([("http://a.example/", page)], "url string, html string")).first()
    assert out.text == "Prices\nTrees\nEnd"


def test_nearest_codes_match_all_pairs(spark):
    codes = [(i, RNG.getrandbits(64) - 2**63) for i in range(150)] + [(i, 77) for i in range(150, 190)]
    table = spark.createDataFrame([*codes, (None, 1), (999, None)], "id long, code long")
    found = {}
    for r in nearest(table, table.where("id % 20 = 0"), 5).orderBy("id", "rank").collect():
        found.setdefault(r.id, []).append((r.distance, r.neighbour_id))
    for i, code in codes[::20]:
        assert found[i] == sorted((((c ^ code) % 2**64).bit_count(), j) for j, c in codes if j != i)[:5]


@pytest.mark.parametrize("length", range(1, 21))
def test_some_mask_fits_beside_any_replaced_words(length):
    masks = MASKS if length >= MASKED_WORDS else short_masks(length, SIMILARITY)
    placed = [{at + i for i, m in enumerate(mask) if m == "1"} for mask in masks for at in range(length - len(mask) + 1)]
    replaced = length - math.ceil(SIMILARITY * length - 1e-9)
    assert all(any(not kept & set(gone) for kept in placed) for gone in itertools.combinations(range(length), replaced))


def test_every_replaced_word_of_a_short_item_is_forgiven(docs):
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in (4, 5, 6, 7, 8, 10)}
    texts, expected = [], {}
    for n, item in items.items():
        for gone in itertools.combinations(range(n), n - math.ceil(0.8 * n)) if n > 4 else [(0,)]:
            expected[len(texts)] = n > 4
            texts.append("before it " + " ".join("other" if i in gone else w for i, w in enumerate(item)) + " and after")
    benchmark = docs([(n, " ".join(item)) for n, item in items.items()]).withColumnRenamed("doc_id", "item_id")
    found = {r.doc_id for r in overlaps(docs(texts), benchmark).collect()}
    assert found == {i for i, hit in expected.items() if hit}


def test_bands_follow_the_wanted_similarity():
    for percent in (50, 70, 80, 85, 95):
        rows = rows_per_band(percent)
        assert (1 - (percent / 100) ** rows) ** (64 // rows) <= 1e-5
    assert rows_per_band(85) > rows_per_band(80) > rows_per_band(50)
