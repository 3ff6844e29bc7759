"""Exact, near-duplicate and line removal on small made-up texts."""

import random
from collections import defaultdict

from clinicflow.llm import exact_dedup, line_dedup, near_dedup


def _words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(count)]


def test_trie_keeps_the_smallest_owner_through_splits_and_spills():
    rng = random.Random(1)
    rows = [("".join(rng.choices("ab", k=rng.randint(0, 6))).encode(), rng.randint(0, 99)) for _ in range(500)]
    trie, found = exact_dedup.PatriciaTrie(), defaultdict(list)
    for at, (key, owner) in enumerate(rows):
        trie.add(key, owner)
        if at % 100 == 99:
            for text, smallest, copies in trie.spill(2000):
                found[text].append((smallest, copies))
    for text, smallest, copies in trie.drain():
        found[text].append((smallest, copies))
    expected = defaultdict(list)
    for key, owner in rows:
        expected[key].append(owner)
    assert {k: (min(o for o, _ in v), sum(c for _, c in v)) for k, v in found.items()} == {
        k: (min(v), len(v)) for k, v in expected.items()
    }


def test_exact_duplicates_ignore_kinds_of_white_space(documents):
    docs = documents([(5, "a \t b"), (3, "a b"), (9, "a\nb"), (4, "a b "), (7, None), (6, ""), (8, "a b")])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {5: (3, 3, False), 3: (3, 3, True), 9: (3, 3, False), 4: (4, 1, True), 7: (6, 2, False), 6: (6, 2, True), 8: (8, 1, True)}


def test_dropping_keeps_columns_and_one_of_repeated_rows(documents):
    docs = documents([(1, "x y"), (1, "x y"), (2, "x  y"), (None, "z")]).withColumnRenamed("source", "key")
    got = exact_dedup.drop_exact_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.key) for r in got.collect()) == [(0, "made up"), (1, "made up")]


def test_dropping_decides_by_text_where_ids_are_missing_or_shared(documents):
    one, two, three = (" ".join(_words(seed, 60)) for seed in (11, 12, 13))
    rows = [(None, one), (None, two), (None, two), (None, three), (4, three), (5, one + " more"), (5, "x"), (5, "y"), (6, "x"), (-7, "y")]
    exact = exact_dedup.drop_exact_duplicates(documents(rows))
    assert sorted((r.doc_id or 0, r.text) for r in exact.collect()) == sorted(
        [(0, one), (0, two), (4, three), (5, one + " more"), (5, "x"), (-7, "y")]
    )
    near = near_dedup.drop_near_duplicates(documents([*rows, (None, two + " more")]))
    got = sorted((r.doc_id or 0, r.text.removesuffix(" more")) for r in near.collect())
    assert got == sorted([(0, two), (4, three), (5, one), (5, "x"), (-7, "y")])


def test_empty_tables(documents):
    docs = documents([])
    for result in (exact_dedup.exact_duplicates(docs), line_dedup.drop_shared_lines(docs), near_dedup.near_duplicates(docs)):
        assert result.count() == 0


def test_near_duplicates_join_across_a_middle_text(documents):
    base = _words(1, 200)
    ends, start = [*base[:-12], *_words(2, 12)], [*_words(3, 12), *base[12:]]
    half = [*base[:100], *_words(4, 100)]
    rows = [(10, " ".join(base)), (7, " ".join(ends)), (8, " ".join(start)), (9, " ".join(half))]
    rows += [(20, " ".join(base).upper()), (21, None), (22, "..."), (23, "one two"), (24, "two one")]
    got = {r.doc_id: r.keep_id for r in near_dedup.near_duplicates(documents(rows)).collect()}
    assert got == {10: 7, 7: 7, 8: 7, 20: 7, 9: 9, 21: 21, 22: 21, 23: 23, 24: 24}


def test_near_copies_of_a_common_text_are_found(documents):
    base = _words(21, 200)
    rows = [(i, " ".join(base)) for i in range(20)] + [(i, " ".join(_words(i, 30))) for i in range(100, 140)]
    rows += [(50, " ".join([*base[:-20], *_words(22, 20)])), (51, " ".join([*base[:-30], *_words(23, 30)]))]
    got = {r.doc_id: r.keep_id for r in near_dedup.near_duplicates(documents(rows)).collect()}
    assert (got[19], got[50], got[51], got[100]) == (0, 0, 51, 100)


def test_near_copies_in_scripts_without_spaces_and_with_their_own_punctuation(documents):
    # Made-up strings of characters, not real sentences.
    rng = random.Random(31)
    rows = []
    for at, first in enumerate((0x4E00, 0x3042, 0x0E01)):
        text = "".join(chr(first + rng.randrange(40)) for _ in range(200))
        rows += [(at * 10, text), (at * 10 + 1, text[:-5] + "abc"), (at * 10 + 2, text[::-1])]
    words = _words(32, 50)
    rows += [(90, " ".join(words)), (91, "\u00a0".join(words)), (92, "\u2014".join(words) + "\u2026")]
    got = {r.doc_id: r.keep_id for r in near_dedup.near_duplicates(documents(rows)).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 10: 10, 11: 10, 12: 12, 20: 20, 21: 20, 22: 22, 90: 90, 91: 90, 92: 90}


def test_large_neighbourhoods_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 4)
    base = _words(5, 150)
    rows = [(i, " ".join([*base[:i], f"edit{i}", *base[i + 1 :]])) for i in range(30)]
    got = {r.keep_id for r in near_dedup.near_duplicates(documents(rows)).collect()}
    assert got == {0}


def test_shared_lines_stay_in_the_last_document_only(documents):
    line = "This line is long enough to count"
    rows = [(1, f"a\n {line}\nb"), (2, line.upper() + "\n"), (3, f"{line}\n{line}"), (4, "a\nb"), (5, None), (6, "a")]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_shared_lines(documents(rows)).collect()}
    assert got == {1: (3, 1, "a\nb"), 2: (2, 1, ""), 3: (2, 0, f"{line}\n{line}"), 4: (2, 0, "a\nb"), 5: (1, 0, ""), 6: (1, 0, "a")}
    two = documents(rows[:2])
    assert sum(r.n_dropped for r in line_dedup.drop_shared_lines(two).collect()) == 0


def test_shared_lines_equal_brute_force_with_shared_and_missing_ids(documents):
    rng = random.Random(31)
    pool = [f"A made-up line, number {i:04}" for i in range(30)] + ["short", ""]
    rows = [(rng.choice([None, *range(12)]), "\n".join(rng.choices(pool, k=rng.randint(0, 4)))) for _ in range(40)]
    rows += [(77, "Nobody else has this line of text"), (77, pool[0]), (78, pool[0]), (79, pool[0].upper() + " "), *rows[:5]]
    got = sorted(line_dedup.drop_shared_lines(documents(rows)).collect(), key=str)
    holders = defaultdict(set)
    for row in rows:
        for line in row[1].split("\n"):
            holders[line.strip().lower()].add(row)
    shared = {key: owners for key, owners in holders.items() if len(key) >= 20 and len(owners) >= 3}
    kept = defaultdict(list)
    for row in rows:
        lines = row[1].split("\n")
        # Of different texts with one id any may be the last owner, so such lines are left to the count below.
        kept[row[0]].append([x for x in lines if x.strip().lower() not in shared])
    assert len(got) == len(rows)
    for doc_id in {row[0] for row in rows}:
        found = [[x for x in r.text.split("\n") if x.strip().lower() not in shared] for r in got if r.doc_id == doc_id]
        assert sorted(x for lines in found for x in lines if x) == sorted(x for lines in kept[doc_id] for x in lines if x)
    for key, owners in shared.items():
        last = max(-1 if doc_id is None else doc_id for doc_id, _ in owners)
        left = {(r.doc_id, r.text) for r in got if key in r.text.lower()}
        assert len(left) == 1 and (-1 if min(left, key=str)[0] is None else min(left, key=str)[0]) == last
