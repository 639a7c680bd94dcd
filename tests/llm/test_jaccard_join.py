import random
import re

from flowsieve.llm.components import connected_components
from flowsieve.llm.jaccard_join import link_similar, list_combinations

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text, width=4):
    words = WORDS.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, percent=85):
    """Size and smallest reachable id of each row, from all pairs."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in set(group)}
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=repr)


def test_groups_match_all_pairs(odd_docs, odd_texts):
    found = link_similar(odd_docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(odd_texts)


def test_frequent_tokens_lose_no_link(odd_docs, odd_texts, monkeypatch):
    monkeypatch.setattr("flowsieve.llm.jaccard_join.CLASSES", ((1, 1), (4, 2), (float("inf"), 3)))
    monkeypatch.setattr("flowsieve.llm.jaccard_join.PAIRS_PER_ENTRY", 1)
    assert sorted(map(tuple, link_similar(odd_docs).collect()), key=repr) == brute_force(odd_texts)


def test_similar_sets_share_an_entry():
    for size in (1, 2, 7, 19, 20, 40, 300):
        own = [(10**6, t * 7919) for t in range(size)]
        for removed in range(size - -(-85 * size // 100) + 1):
            part = own[removed:]
            assert list_combinations(size, own, 85) & list_combinations(len(part), part, 85)


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(40, 60)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 10 for i in range(11, 31)} | {i: 40 for i in range(41, 60)}


def test_copies_in_and_across_slices(odd_docs, odd_texts):
    """A shingle found both in its own slice of text and elsewhere counts once."""
    found = link_similar(odd_docs.repartition(7).union(odd_docs))
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(odd_texts * 2)


def test_large_group_of_changed_copies(spark, monkeypatch):
    """Copies with few or many changes, some of them the same, link exactly when all pairs say so."""
    monkeypatch.setattr("flowsieve.llm.jaccard_join.PAIRS_PER_ENTRY", 0)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):
        copy = list(words)
        for _ in range(draw.randrange(8)):
            place = draw.randrange(0, 120, 10)
            copy[place] = draw.choice(["", "x", f"y{i}"])
        rows.append((i, " ".join(copy[: draw.choice([120, 120, 112])])))
    found = link_similar(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rows)
