"""Suggested diagnoses and disease combinations, against plain Python."""

import random
import unicodedata
from collections import Counter
from itertools import combinations

from clinicflow.operators.combinations import disease_combinations
from clinicflow.operators.repairs import diagnosis_repairs
from clinicflow.plans import queries

CATALOG = [("T1", "Fièvre"), ("T889", "Crohn's disease"), ("T890", "Asthma"), ("X", "Flu")]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_entry_within_two_edits_is_suggested(spark):
    rng = random.Random(5)
    # Made-up misspellings: characters deleted, doubled or replaced.
    cases = Counter({(None, None): 2, ("", " "): 1, ("T889 ", None): 1, (None, "x" * 5000): 1, ("t1", "FIÈVRE"): 3, ("T", "Crohn’s diseas"): 1})
    for _ in range(150):
        texts = []
        for text in (rng.choice(CATALOG)[0], rng.choice(CATALOG)[1]):
            for _ in range(rng.randint(0, 4)):
                at = rng.randint(0, len(text))
                text = text[:at] + rng.choice(["", "a", "8", "é", text[at : at + 1] * 2]) + text[at + 1 :]
            texts.append(text)
        cases[tuple(texts)] += 1
    rows = [(*case, reason) for case, n in cases.items() for reason in ["diagnosis"] * n + [None, "patient"]]
    history = spark.createDataFrame(rows, "diagnosis_code string, diagnosis_description string, reject_reason string")
    catalog = spark.createDataFrame(CATALOG, "diagnosis_code string, diagnosis_description string")
    got = [tuple(r) for r in diagnosis_repairs(history, catalog).collect()]

    def key(text):
        return text.replace("’", "'").replace("È", "È").strip().lower()

    expected = []
    for case, n in cases.items():
        found = []
        for entry in CATALOG:
            edits = min((_edits(key(a), key(b)) for a, b in zip(case, entry) if a is not None), default=9)
            if edits <= 2:
                found.append((*case, n, *entry, edits))
        expected += found or [(*case, n, None, None, None)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def _brute_force(patients, one_patient_in):
    single = Counter(code for codes in patients for code in codes)
    sets = Counter(found for codes in patients for size in range(2, len(codes) + 1) for found in combinations(sorted(codes), size))
    result = {}
    for found, n in sets.items():
        if n * one_patient_in >= len(patients):
            chance = 1.0
            for code in found:
                chance *= single[code] / len(patients)
            result["+".join(found)] = (n, round(n / len(patients), 12), round(n / len(patients) / chance, 6))
    return result


def _found(result):
    rows = result.collect()
    assert len({r.diagnosis_codes for r in rows}) == len(rows)
    return {r.diagnosis_codes: (r.patients, round(r.share, 12), round(r.lift, 6)) for r in rows}


def test_disease_combinations_equal_brute_force(spark):
    rng = random.Random(6)
    patients = [rng.sample("ABCDEF", rng.choice([1, 1, 1, 2, 3, 5])) for _ in range(300)]
    register = spark.createDataFrame([(p,) for p in patients], "diagnoses array<string>")
    for one_patient_in in (10, 30, 10_000):
        assert _found(disease_combinations(register, one_patient_in)) == _brute_force(patients, one_patient_in)
    assert disease_combinations(register.limit(0)).count() == 0
    assert disease_combinations(register.where("size(diagnoses) = 1")).count() == 0


def test_disease_combinations_of_the_landing_tables(spark, smallest):
    patients = [r.diagnoses for r in queries.patient_register(spark, smallest).collect()]
    assert _found(queries.disease_combinations(spark, smallest)) == _brute_force(patients, 10_000)
