from __future__ import annotations

import random
import re
from collections import Counter

from ledgerloom.llm.mixing import mix_sources, take_mixed
from ledgerloom.llm.quality import BAD, GOOD, RULES, judge_quality, text_measures, vote
from ledgerloom.llm.toxicity import learn_toxicity, score_toxicity
from ledgerloom.llm.url_filter import filter_urls
from tests.llm.texts import ODD, sentence, table


def test_mix_meets_targets(spark):
    draw = random.Random(7)
    docs = None
    for source, n in (("a", 400), ("b", 150), ("c", 200), (None, 90)):
        part = table(spark, [(draw.randrange(10**9), sentence(draw, draw.randint(1, 30))) for _ in range(n)], source)
        docs = part if docs is None else docs.union(part)
    rows = mix_sources(docs.union(table(spark, ODD, "empty")), weights=[3, 1, 2], share=1.5).collect()
    sources = {row.source: row for row in rows}
    total = sum(row.source_size for row in sources.values())
    assert abs(sum(row.target for row in sources.values()) - 1.5 * total) < 1e-6 * total
    for source, row in sources.items():
        taken = sum(r.taken for r in rows if r.source == source)
        assert abs(taken - row.target) <= 30 and row.target <= 2 * row.source_size + 1e-9
    # Sources that aren't full share by weight: a 3, b 1, c 2, "empty" 3 and null 1.
    free = {s: row.target / w for (s, w) in (("a", 3), ("b", 1), ("c", 2), (None, 1)) if (row := sources[s]).target < 2 * row.source_size}
    assert max(free.values()) - min(free.values()) < 1e-6
    assert all(row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in rows)
    assert mix_sources(docs.limit(0), weights=[1]).count() == 0


def test_important_documents_are_taken_more_often(spark):
    docs = table(spark, [(i, "a b c d") for i in range(2000)]).selectExpr("*", "if(doc_id < 1000, 3, 1) as weight")
    taken = [row.doc_id < 1000 for row in mix_sources(docs, [1], share=0.4, importance="weight").collect() if row.copies]
    assert len(taken) == 800 and 550 < sum(taken) < 650


def test_mixed_rows_stay_whole(spark):
    texts = [(i, f"a b c d {i}") for i in range(40)] + [(7, "again one id"), (7, "again one id"), (None, "no id"), *ODD]
    docs = table(spark, texts).selectExpr("*", "'own' as taken", "'own' as copies", "'own' as number", "'own' as row")
    mixed = take_mixed(docs, weights=[1], share=1.0)
    assert mixed.columns == docs.columns
    with_words = [row for row in docs.collect() if (row.text or "").strip(" \t\n")]
    assert sorted(map(tuple, mixed.collect()), key=repr) == sorted(map(tuple, with_words), key=repr)
    assert take_mixed(docs.limit(0), weights=[1]).count() == 0


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_brute_force(spark):
    draw = random.Random(8)
    texts = [(i, "".join(draw.choices(["a ", "b ", "c\n", "\t", "#|x ", "a b c a b c a b c ", "\n"], k=draw.randint(0, 40)))) for i in range(200)]
    docs = table(spark, texts + ODD)
    found = text_measures(docs).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, found)) == sorted(measures(row.text or "") for row in docs.collect())


def test_distinct_words_are_counted_over_the_whole_text(spark):
    draw = random.Random(14)
    prose, few = sentence(draw, 1800), ["a", "b", "c", "d", "e"]
    texts = [
        (1, " ".join([*prose.split()[:200], *draw.choices(few, k=1800)])),
        (2, " ".join([*draw.choices(few, k=200), prose])),
    ]
    rule = next(rule for rule in RULES if rule.name == "few_distinct_words")
    votes = text_measures(table(spark, texts)).select("doc_id", vote(rule).alias("vote")).collect()
    assert {row.doc_id: row.vote for row in votes} == {1: BAD, 2: GOOD}


def test_junk_is_rejected_without_labels(spark):
    draw = random.Random(9)
    good = [(i, sentence(draw, 60)) for i in range(300)]
    junk = [(i, sentence(draw, 60).replace(" ", "*** ")) for i in range(300, 330)]
    rows = {row.doc_id: row for row in judge_quality(table(spark, good + junk + ODD)).collect()}
    assert all(rows[i].kept for i, _ in good) and not any(rows[i].kept for i, _ in junk + ODD)
    assert judge_quality(table(spark, ODD).limit(0)).count() == 0


def test_toxic_words_are_found_also_misspelt(spark):
    draw = random.Random(10)
    insults = ["blorgface", "snotling", "gruntwad"]  # made up for the test
    rows = []
    for i in range(400):
        words = sentence(draw, 40).split()
        if i % 4 == 0:
            words[3], words[20] = draw.sample(insults, 2)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(known, known.select("doc_id", "toxic"))
    new = [(i, sentence(draw, 200)) for i in range(20)]
    new += [(100, f"{new[0][1]} Blorg-face! and gruntwad"), (101, f"{new[1][1]} blorgxface snotling")]
    docs = table(spark, new + ODD)
    scored = score_toxicity(docs, model)
    assert scored.select("row.*").columns == docs.columns
    assert {row.row.doc_id for row in scored.where("predicted = 1").collect()} == {100, 101}
    nothing = learn_toxicity(docs, known.select("doc_id", "toxic").limit(0))
    assert score_toxicity(docs, nothing).where("predicted = 1").count() == 0


def test_longest_url_rule_wins(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("a.org", "/x", "block")]
    urls = {
        "http://shop.com/a": "com/",
        "HTTPS://Example.com/en/1?x=/fr/": "example.com/en/",
        "http://m.www.example.com/en/": "www.example.com/en/",
        "http://example.com/en": "com/",
        "http://notexample.com/en/": "com/",
        "http://a.org/xyz/1": "a.org/x",
        "http://a.org/y/x": None,
        "http://shop.com": None,
        "shop.com/a": None,
        "": None,
        None: None,
    }
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id long, url string")
    found = filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {row.page_id: row.rule for row in found} == dict(enumerate(urls.values()))
    verdicts = {host + path: verdict for host, path, verdict in rules}
    assert all(row.verdict == verdicts.get(row.rule, "allow") for row in found)
    assert filter_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).where("rule is not null").count() == 0
    assert filter_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def brute_force_rule(url, rules):
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url).groups() if "://" in (url or "") else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(-len(h + p), h + p) for h, p, _ in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return min(fits)[1] if fits else None


def test_url_rules_match_brute_force(spark):
    draw = random.Random(15)
    name = lambda most: ".".join(draw.choices(["a", "b", "com"], k=draw.randint(1, most)))
    folders = lambda: "/" + "".join(draw.choices(["x/", "y/", "x", "/", ""], k=draw.randint(0, 4)))
    rules = sorted({(name(3), draw.choice(["", folders()])): draw.choice(["allow", "block"]) for _ in range(60)}.items())
    rules = [(host, path, verdict) for (host, path), verdict in rules]
    urls = [f"http://{name(5).upper() if i % 5 == 0 else name(5)}{folders()}{draw.choice(['', '?q=/x/', '#x'])}" for i in range(500)]
    urls += ["http://a.com/" + "x/" * 16_000, "http://" + "a." * 2_000 + "com/x/", "://", "a://b://com/x/"]
    pages = spark.createDataFrame([(i, url, "own") for i, url in enumerate(urls)], "page_id long, url string, key string")
    found = filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {row.page_id: row.rule for row in found} == {i: brute_force_rule(url, rules) for i, url in enumerate(urls)}
