"""Operators on texts, each against a brute-force version on made-up rows, odd ones included."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm import articles, language, mixing, packing, privacy, pseudo_likelihood, simhash

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = "river stone the of cloud walks slowly Bright, under café Ärger 12 don't <|endoftext|> ΑΣ e\u0301t\u00a0x".split(" ")
# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, length string, part string, spans string, id string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in texts], SCHEMA)


def _text(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_texts():
    texts = [(i, _text(i, 5 + 37 * i)) for i in range(30)]
    return [*texts, (30, None), (31, ""), (32, " \n\t"), (5, texts[5][1]), (5, texts[5][1]), (33, texts[5][1]), (34, "x" * 5_000)]


def test_packing_holds_every_id_once(spark, odd_texts):
    limit = 128
    rows = packing.pack(_docs(spark, odd_texts), TOKENIZER, sequence_tokens=limit).collect()
    of = Tokenizer.from_file(TOKENIZER)
    want = sorted((i, *of.encode(t or "", add_special_tokens=False).ids, 1) for i, t in odd_texts)
    pieces: dict = {}
    for r in rows:
        ids = np.frombuffer(r.content, "<u4").tolist()
        assert len(ids) == r.length
        pieces.setdefault((r.doc_id, r.start), []).extend([ids])
    got = []
    for i, t in odd_texts:
        ids, n = [], None
        while pieces.get((i, len(ids))):
            ids += pieces[(i, len(ids))].pop()
        got.append((i, *ids))
    if len({i for i, _ in odd_texts}) == len(odd_texts):
        assert sorted(got) == want
    assert sum(r.length for r in rows) == sum(len(w) - 1 for w in want)
    places: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= limit
    assert packing.pack(_docs(spark, []), TOKENIZER).count() == 0


def test_packing_hands_on_few_ids_at_a_time(monkeypatch):
    """One batch of texts, as Spark gives it to a task, has many times the ids that may be held together."""
    monkeypatch.setattr(packing, "BYTES_AT_ONCE", 10_000)
    batch = pd.DataFrame([(i, _text(i, 300), 0) for i in range(200)])
    names = ["key", "part", "first_block", "blocks", "rest", "doc_tokens", "size_class", "row_in_class"]
    frames = list(packing.encoded_rows(iter([batch, batch[:0], batch]), names, TOKENIZER, 128, b"\1\0\0\0", packing.token_ids))
    assert max(4 * f.doc_tokens.iloc[:-1].sum() for f in frames) < 10_000
    rows = pd.concat(frames, ignore_index=True)
    assert rows.key.tolist() == 2 * list(range(200))
    assert (rows.first_block == rows.blocks.map(len).cumsum().shift(fill_value=0)).all()
    assert (rows.row_in_class == rows.groupby("size_class").cumcount()).all()


def test_patterns_fit_and_use_no_more_than_there_is():
    demand = np.random.default_rng(0).integers(0, 50, 33)
    demand[0] = 0
    patterns = packing.cutting_patterns(demand, 32)
    assert all((counts * np.arange(33)).sum() <= 32 for counts, _ in patterns)
    assert (sum(counts * times for counts, times in patterns) <= demand).all()


def test_simhash_groups_equal_brute_force(spark, odd_texts):
    near = [(100 + i, _text(7, 264).replace("river", "rivers", i)) for i in range(6)]
    texts = [*odd_texts, *near]
    rows = simhash.near_duplicates(_docs(spark, texts)).collect()
    assert len(rows) == len(texts)

    def brute(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: brute(t) for i, t in texts}
    assert {(r.doc_id, r.fingerprint % 2**64) for r in rows} == set(prints.items())
    group = {i: i for i in prints}
    while (new := {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}) != group:
        group = new
    assert {(r.doc_id, r.component_id) for r in rows} == set(group.items())
    assert simhash.near_duplicates(_docs(spark, [])).count() == 0


def test_links_reach_the_last_bit(spark):
    rng = random.Random(1)
    start = rng.getrandbits(63)
    prints = {start ^ sum(1 << b for b in rng.sample(range(63), n)) for n in (0, 1, 2, 3, 4, 4, 4, 5, 5, 6) for _ in range(5)}
    rows = list(enumerate(prints))
    got = [tuple(sorted(r)) for r in simhash.fingerprint_links(spark.createDataFrame(rows, "id long, fingerprint long")).collect()]
    want = [(i, j) for i, a in rows for j, b in rows if i < j and (a ^ b).bit_count() <= 4]
    assert sorted(got) == want


def test_one_shuffle_serves_both_sides_of_the_fingerprint_join(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = simhash.fingerprint_links(spark.createDataFrame([(i, i * 0x9E3779B97F4A7) for i in range(50)], "id long, fingerprint long"))
        links.collect()
        plan = links._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ReusedExchange" in plan


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    own = {"aa": "kalo mira tenu sovi", "bb": "strach bleng wurst knopf"}
    rows = [(" ".join(rng.choices(own[lang].split(), k=20)), lang) for lang in own for _ in range(20)]
    model = language.train(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    # Known words, unseen words with known n-grams, and texts without a letter: number signs are none.
    tested = ["Mira, kalo!", "wurstknopf", "12 3!", "\u00bd \u00b2", "", None, "kalo " * 250_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(tested)], "lang int, text string")
    got = docs.select("lang", language.prediction(F.col("text"), model, docs).alias("p")).orderBy("lang").collect()
    assert [r.p.lang for r in got] == ["aa", "bb", "und", "und", "und", "und", "aa"]
    assert language.train(spark.createDataFrame([], "text string, lang string")).predict(["mira"]) == [("und", 0.0)]


def test_language_scores_equal_a_plain_computation(spark):
    rng = random.Random(7)
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "\u0431\u0432\u0433ab"}
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(60)] for lang, letters in alphabets.items()}
    rows = [(" ".join(rng.choices(words[lang], k=30)), lang) for lang in words for _ in range(15)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    counts = [{lang: Counter() for lang in words} for _ in range(2)]
    for text, lang in rows:
        for word in text.split():
            counts[0][lang][word] += 1
            marked = f"<{word}>"
            counts[1][lang].update(marked[i : i + n] for n in range(1, 5) for i in range(len(marked) - n + 1))
    known = [set().union(*table.values()) for table in counts]

    def frequency(table, lang, term):
        return math.log((counts[table][lang][term] + 0.5) / (counts[table][lang].total() + 0.5 * len(known[table]) + 0.5))

    def word_score(word, lang):
        if word in known[0]:
            return frequency(0, lang, word)
        marked = f"<{word}>"
        for n in range(4, 0, -1):
            found = [g for g in (marked[i : i + n] for i in range(len(marked) - n + 1)) if g in known[1]]
            if found:
                return sum(frequency(1, lang, g) for g in found) / len(found)
        return 0.0

    for _ in range(60):
        tested = ["".join(rng.choices("abcdefghijklz\u0431", k=rng.randint(1, 7))) for _ in range(4)] + rng.choices(words["aa"], k=1)
        sums = {lang: sum(word_score(w, lang) for w in tested) for lang in words}
        best = max(sums, key=sums.get)
        ((lang, score),) = model.predict([" ".join(tested)])
        assert score == pytest.approx(1 / sum(math.exp(s - sums[best]) for s in sums.values()), abs=1e-3)
        assert lang == best or sums[best] - sums[lang] < 1e-3


def test_personal_data_and_the_names_that_reveal_it(spark):
    """Made-up people and addresses."""
    texts = [
        (1, "x.y@a.example.org_z@b.example 10.0.0.256 10.0.0.25.7 +1 (555) 010-9999 é4111 1111-1111 1111"),
        (2, None),
        (3, "@@@ a@b +12 1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9"),
        (10, "lunch with Quillhaven (q@mail.example) tomorrow"),
        (11, "invoice from quillhaven, q@mail.example, unpaid"),
        (12, "Quillhaven moved: write to q@mail.example instead"),
        (13, "boats? q@mail.example, says Quillhaven, sells some"),
        # Near copies of one passage reveal nothing.
        *((14 + i, f"harbour master Tolvanen r@mail.example keeps gate {i}") for i in range(4)),
        (20, "Ask quillhaven about the plan"),
        *((30 + i, f"plain text number {i} wrote again") for i in range(400)),
    ]
    rows = {r.doc_id: r for r in privacy.find_personal_data(_docs(spark, texts)).withColumn("clean", privacy.without_spans(F.col("text"), F.col("spans"))).collect()}
    assert [(s.kind, s.value) for s in rows[1].spans] == [
        ("email", "x.y@a.example.org"),
        ("email", "_z@b.example"),
        ("ip", "10.0.0.25"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert all(texts[0][1][s.start : s.end] == s.value for s in rows[1].spans)
    assert rows[1].clean == "[EMAIL][EMAIL] 10.0.0.256 [IP].7 [PHONE] é[CARD]"
    assert rows[2].spans == [] and rows[3].spans == [] and rows[30].clean == "plain text number 0 wrote again"
    assert rows[20].clean == "Ask [TERM] about the plan"
    assert rows[10].clean == "lunch with [TERM] ([EMAIL]) tomorrow"
    assert rows[14].clean == "harbour master Tolvanen [EMAIL] keeps gate 0"
    assert privacy.find_personal_data(_docs(spark, [])).count() == 0


def test_places_in_a_text_with_many_matches(spark):
    """Made-up addresses, more than one block of them."""
    text = " \u00e9 ".join(f"u{i}@h{i}.example" for i in range(3_000))
    row = privacy.find_personal_data(_docs(spark, [(1, text)])).select("spans", privacy.without_spans(F.col("text"), F.col("spans")).alias("clean")).first()
    assert [(s.start, s.end) for s in row.spans if s.kind == "email"] == [m.span() for m in re.finditer(r"[^ ]+@[^ ]+", text)]
    assert row.clean == re.sub(r"[^ ]+@[^ ]+", "[EMAIL]", text)


def test_names_in_templates_copies_and_many_documents_are_revealing(spark):
    """Made-up people and addresses."""
    rng = random.Random(6)
    plain = [f"w{a}{b}{c}" for a in "abcdefgh" for b in "aeiou" for c in "klmnprst"]

    def words(n):
        return " ".join(rng.choices(plain, [1 / (i + 1) for i in range(len(plain))], k=n))

    texts = [f"{words(20)}. Yours, Quillhaven q@mail.example, {words(5)}" for _ in range(4)]  # a fixed template
    texts += [f"{words(9)} Marrowby m@mail.example {words(9)}" for _ in range(3)] * 5  # copies
    texts += [f"{words(9)} Osterlund o@mail.example {words(9)}" for _ in range(300)]  # a frequent name
    texts += [f"harbour master Tolvanen r@mail.example keeps gate {i}" for i in range(9)]  # one passage
    texts += [words(20) for _ in range(12_000)] + ["Ask Quillhaven, Marrowby, Osterlund and Tolvanen"]
    found = privacy.find_personal_data(_docs(spark, enumerate(texts))).filter(F.col("doc_id") == len(texts) - 1).first()
    assert [s.value for s in found.spans] == ["Quillhaven", "Marrowby", "Osterlund"]


def test_articles_without_what_surrounds_them():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
    <nav><a href=/>Home</a></nav><script>var a="</p>";</script><div class="cookie-notice">We use cookies.</div>
    <article><header><h1>A &amp; B</h1></header><p>One <b>bold</b>  line.<p>Two<br>lines &lt;3.<form><input>Send</form>
    <!-- <p>hidden</p> --><ul><li>item<li>more</ul><section class="comments"><p>First!</p></section></article>
    <aside>Read this too</aside><footer>Imprint</footer></body>"""
    assert articles.main_text(page) == "A & B\nOne bold line.\nTwo lines <3.\nitem\nmore"
    plain = "<body><div id=menu>Menu</div><div><h1>Title</h1><p>" + "Some text, with marks. " * 9 + "</p><p>End.</p></div>"
    assert articles.main_text(plain) == "Title\n" + " ".join(["Some text, with marks."] * 9) + "\nEnd."
    assert [articles.main_text(p) for p in (None, "", "<p", "<nav>x</nav>")][0::3] == ["", ""]


def test_articles_that_only_tease_other_stories_are_left_out():
    lines = [f"The harbour was quiet on day {i}, and the boats stayed in." for i in range(12)]
    story = "<h1>Harbour</h1>" + "".join(f"<p>{line}</p>" for line in lines)
    card = "<article><h3><a href=/x>Other story</a></h3><p>A short teaser, nothing more.</p></article>"
    for page in (f"{card * 2}<div>{story}</div>{card * 4}", f"<main>{card * 3}<div>{story}</div></main>", f"<div>{card}</div><article>{story}</article>"):
        assert articles.main_text(f"<body>{page}</body>") == "\n".join(["Harbour", *lines])


def test_names_never_discard_what_holds_the_article():
    lines = [f"The harbour was quiet on day {i}, and the boats stayed in." for i in range(12)]
    story = "<h1>Harbour</h1>" + "".join(f"<p>{line}</p>" for line in lines)
    aside = "<div class='sidebar'><p>Read this too, it is short.</p></div><p class=share>Share it, now.</p>"
    for page in (
        f"<body class='has-sidebar'>{aside}<div>{story}</div></body>",
        f"<body><div id=content-with-sidebar>{aside}<div>{story}</div></div><footer>Imprint</footer></body>",
        f"<body>{aside}<article class='share-enabled'>{story}{aside}</article></body>",
        f"<body><div class='share-enabled'>{story}</div>{aside}</body>",
        f"<body><div>{story}</div><div class=comments>{'<p>I was there too, and I saw no boat at all.</p>' * 30}</div></body>",
    ):
        assert articles.main_text(page) == "\n".join(["Harbour", *lines]), page[:60]


def test_articles_keep_headlines_tables_and_short_sections():
    story = "".join(f"<p>The harbour was quiet on day {i}, and the boats stayed in, one by one.</p>" for i in range(6))
    cells = "<table><tr><td>1</td><td>Oak</td></tr><tr><td>2</td><td>Elm</td></tr></table>"
    inside = f"<div><h1>Harbour</h1></div><div>By Ann</div><div>{story}</div>{cells}<section><h2>Open?</h2><p>No.</p></section>"
    menu = "<div><a href=1>Home</a> <a href=2>News</a></div>"
    for page in (f"<body>{menu}<article>{inside}</article>{menu}</body>", f"<body>{menu}<div><div><p>All quiet here, with light rain.</p></div>{inside}</div>{menu}</body>"):
        lines = articles.main_text(page).split("\n")
        assert [x for x in lines if "quiet" not in x] == ["Harbour", "By Ann", "1", "Oak", "2", "Elm", "Open?", "No."]


def test_pages_of_unclosed_markup():
    assert articles.main_text("<p>One, two.</p>" + "<script " * 200_000).startswith("One, two.")
    assert articles.main_text("<p>One, two.</p><script>if (a > b) run(); more") == "One, two."
    assert articles.main_text("<p>One, two.</p><!-- a > b, more") == "One, two."
    assert articles.main_text("<p>One, two.</p><p>Three") == "One, two.\nThree"


def test_rates_meet_the_targets(spark):
    rng = random.Random(3)
    kinds = {"calm": "quiet lake evening light", "rude": "shout noise angry fight"}
    rows = [(i, " ".join(rng.choices(kinds[k].split(), k=rng.randint(5, 60))), k) for i in range(300) for k in [("calm", "rude")[i % 3 == 0]]]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, domain string")
    model = mixing.fit_domains(docs)
    members = docs.select("doc_id", mixing.memberships(F.col("text"), model, docs).alias("m")).select("doc_id", "m.*").cache()
    rate = mixing.fit_rates(members, model.domains, {"calm": 0.9, "rude": 0.1})
    got = members.withColumn("rate", rate).toPandas()
    shares = (np.stack(got.p) * (got.rate * got.tokens).to_numpy()[:, None]).sum(axis=0) / got.tokens.sum()
    assert shares == pytest.approx([0.9, 0.1], abs=0.001) and got.rate.min() >= 0
    empty = mixing.fit_domains(docs.limit(0))
    assert members.select(mixing.fit_rates(members, empty.domains, {}).alias("r")).distinct().first().r == 1


def test_labelled_texts_are_chosen_by_key(spark):
    docs = _docs(spark, [(i, f"text {i}") for i in range(2_000)] + [(5_000, None)])
    named = [(i, "calm") for i in range(1_000)] + [(3, "angry"), (4, None), (5_000, "calm"), (9_999, "calm"), (None, "calm")]
    labels = spark.createDataFrame(named, "doc_id long, domain string")
    rows = mixing.labelled_texts(docs, labels).collect()
    assert len(rows) == 1_000 and [r.domain for r in rows if r.text == "text 3"] == ["angry"]
    assert 100 < mixing.labelled_texts(docs, labels, sample_rows=200).count() < 300
    assert mixing.labelled_texts(docs, labels.limit(0)).count() == 0


def test_predictable_texts_score_higher(spark):
    phrase = "over the hills and far away we go".split()
    rng = random.Random(4)
    texts = [(i, " ".join(phrase * 40)) for i in range(200)]
    texts += [(1_000, " ".join(phrase * 5)), (1_001, " ".join(rng.sample(phrase * 5, 40))), (1_002, None), (1_003, "")]
    rows = {r.doc_id: r for r in pseudo_likelihood.score(_docs(spark, texts), rounds=3, masked_every=2).collect()}
    assert rows[1_000].log_likelihood > rows[1_001].log_likelihood
    assert (rows[1_002].n_words, rows[1_002].log_likelihood, rows[1_003].per_word) == (0, 0.0, None)
    assert pseudo_likelihood.score(_docs(spark, [])).count() == 0


def test_rare_words_score_higher_than_gibberish(spark, monkeypatch):
    """Made-up words: 1,600 frequent ones, rare ones that 8 texts share, and gibberish that occurs once."""
    rng = random.Random(5)
    frequent = [f"f{i}" for i in range(1_600)] * 20
    rng.shuffle(frequent)
    texts = [(i, " ".join(frequent[i * 40 : i * 40 + 40])) for i in range(800)]
    texts += [(1_000 + i, " ".join(rng.sample([f"rare{j}" for j in range(40)], 40))) for i in range(8)]
    texts += [(2_000 + i, " ".join(f"junk{i}x{j}" for j in range(40))) for i in range(8)]
    scores = []
    for common in (pseudo_likelihood.COMMON, 1_610):  # counts that every task gets, and counts joined by word
        monkeypatch.setattr(pseudo_likelihood, "COMMON", common)
        rows = {r.doc_id: r.per_word for r in pseudo_likelihood.score(_docs(spark, texts)).collect()}
        assert min(rows[1_000 + i] for i in range(8)) > max(rows[2_000 + i] for i in range(8)) + 1
        scores.append([rows[i] for i, _ in texts])
    assert scores[0] == pytest.approx(scores[1], abs=0.05)


@pytest.mark.parametrize(("rounds", "masked_every"), [(2, 8), (3, 8), (8, 8), (1, 4)])
def test_every_word_is_masked_once(rounds, masked_every):
    firsts = [first for number in range(rounds) for first in pseudo_likelihood.masked_steps(number, rounds, masked_every)]
    assert sorted(firsts) == list(range(masked_every))
