from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerloom.llm.components import connected
from ledgerloom.llm.near_dedup import group_near_duplicates
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from ledgerloom.llm.vector_dedup import bucket_plan, cross_polytope_keys, group_near_vectors
from tests.llm.texts import ODD, sentence, table


def smallest_reachable(nodes, links):
    root = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("links_per_task", [1_000_000, 40])
def test_connected_components(spark, links_per_task):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(150)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    expected = smallest_reachable(set(sum(links, ())), links)
    found = connected(spark.createDataFrame(links, "a long, b long"), links_per_task).collect()
    assert {row.node: row.root for row in found} == {node: root for node, root in expected.items() if node != root}


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(4)
    texts = [(i, sentence(draw, 60)) for i in range(30)]
    for i in range(30, 150):  # copies of the first ones with a few words changed, so that some are linked through others
        words = texts[i % 4][1].split()
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = "new" + str(draw.randrange(99))
        texts.append((i, " ".join(words).title() if i % 2 else " ".join(words)))

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)}

    sets = {i: shingles(text) for i, text in texts}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    rows = group_near_duplicates(table(spark, texts), size=3, percent=85).collect()
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert all(row.kept == (row.doc_id == row.component_id) and row.n_shingles == len(sets[row.doc_id]) for row in rows)


def test_near_duplicates_of_odd_rows(spark):
    rows = group_near_duplicates(table(spark, ODD)).collect()
    assert sorted((row.doc_id or 0, row.n_shingles, row.component_id or 0, row.kept) for row in rows) == [
        (0, 1, 0, True), (1001, 0, 1001, True), (1002, 0, 1002, True), (1003, 0, 1003, True),
        (1004, 1, 1004, True), (1004, 1, 1004, True), (1005, 1, 1005, True), (1006, 1, 1006, True),
    ]  # fmt: off
    assert group_near_duplicates(table(spark, ODD).limit(0)).count() == 0


def test_passages_stay_where_they_occur_first(spark):
    draw = random.Random(5)
    passage, line = sentence(draw, 60), sentence(draw, 12)
    own = [sentence(draw, 80) for _ in range(6)]
    texts = [
        (1, f"{own[0]}\n{passage}\n{line}"),
        (2, f"{own[1]} {passage} {own[2]}"),  # in the middle of a line
        (3, f"{own[3]}\n{line}"),  # a short line in common stays
        (4, f"{passage}"),
        (5, own[4]),
    ]
    docs = table(spark, texts + ODD)
    result = remove_repeated_passages(docs)
    assert result.columns == docs.columns
    after = {row.doc_id: row.text for row in result.collect()}
    assert {i: after[i] for i in (1, 3, 5)} == {i: text for i, text in texts if i in (1, 3, 5)}
    assert after[2].startswith(own[1]) and after[2].endswith(own[2])
    assert len(after[2].split()) < 160 + 30 and len(after[4].split()) < 5
    assert {i: after[i] for i, _ in ODD} == dict(ODD)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_near_copies_go_although_many_lines_share_a_run_of_words(spark):
    draw = random.Random(11)
    common = sentence(draw, 14)
    texts = [(i, f"{sentence(draw, 40)} {common} {sentence(draw, 40)}") for i in range(300)]
    for i in range(300, 340):
        words = texts[i - 300][1].split()
        words[8] = "changed"
        texts.append((i, " ".join(words)))
    after = {row.doc_id: row.text for row in remove_repeated_passages(table(spark, texts)).collect()}
    assert after == {i: text if i < 300 else "" for i, text in texts}


def test_passages_within_lines_go_as_a_whole(spark):
    draw = random.Random(12)
    passages = [sentence(draw, draw.randint(24, 60)) for _ in range(60)]
    own = [(sentence(draw, 30), sentence(draw, 30)) for _ in range(120)]
    texts = [(i, f"{a} {passages[i % 60]} {b}") for i, (a, b) in enumerate(own)]
    after = {row.doc_id: row.text for row in remove_repeated_passages(table(spark, texts)).collect()}
    assert after == {i: text if i < 60 else " ".join(own[i]) for i, text in texts}


def test_passages_in_short_lines_go(spark):
    draw = random.Random(13)
    items = [sentence(draw, draw.randint(1, 4)) for _ in range(25)]
    own = [sentence(draw, 40) for _ in range(4)]
    texts = [
        (1, "\n".join([own[0], *items])),
        (2, "\n".join([own[1], *items, own[2]])),
        (3, "\n".join([own[3], " ".join(items)])),
    ]
    after = {row.doc_id: row.text for row in remove_repeated_passages(table(spark, texts)).collect()}
    assert after[1] == texts[0][1] and after[2] == f"{own[1]}\n{own[2]}" and after[3] == f"{own[3]}\n"


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(6)
    base = draw.normal(size=(40, 24))
    vectors = np.concatenate([base, base[:8].repeat(12, axis=0) + draw.normal(size=(96, 24)) * 0.25, base[:5]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    links = [(a, b) for a, b in np.argwhere(near).tolist() if a < b]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None] * 24, 1), (904, rows[0][1], None), (905, [], 0), (None, rows[1][1], 1)]
    found = group_near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    usable = [row for row in found if row.vec_id is not None and row.vec_id < 900]
    assert {row.vec_id: row.component_id for row in usable} == smallest_reachable(range(len(rows)), links)
    assert {row.vec_id: row.n_links for row in usable} == dict(enumerate((near.sum(axis=1) - 1).tolist()))
    assert len(found) == len(rows) + len(odd)
    assert all(row.n_links == 0 and row.kept for row in found if row not in usable)


def test_more_vectors_get_more_buckets_at_equal_recall():
    assert bucket_plan(50_000, 64) == (3, 20)
    draw = np.random.default_rng(8)
    one, other = draw.normal(size=(2, 400, 16))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (one * other).sum(axis=1)[:, None] * one
    other /= np.linalg.norm(other, axis=1)[:, None]
    near = 0.93 * one + np.sqrt(1 - 0.93**2) * other
    for vectors in (1_000, 1_000_000, 30_000_000):
        turns, tables = bucket_plan(vectors, 16)
        assert 32**turns >= vectors
        a, b = (cross_polytope_keys(x, turns, tables) for x in (one, near))
        assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(a, b)]) >= 0.99
        assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(a, np.roll(b, 1, axis=0))]) < 0.3
