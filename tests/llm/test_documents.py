"""Filters, de-duplication and mixing against brute-force versions on small rows."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from fleetalloc.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from tests.llm.made import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(text):
    return WORD.findall(text or "")


# Quality rules

def _measures(text):
    w, text = _words(text), text or ""
    seen = Counter(zip(w, w[1:], w[2:], strict=False))
    covered = {j for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if _words(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_direct_count(spark):
    rows = [(i, prose(i, 5 + 12 * i, vocabulary=4 + i), "a") for i in range(40)]
    rows += [(100, "x y z x y z x y", "a"), (101, "a a a a a", "a"), (102, "é*# $x|\nq\nq\n\n\n", "a"), (103, "one", "a"), *ODD]
    got = quality_rules.quality_rules(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert (Counter((r.doc_id, *(r[n] for n in names)) for r in got)
            == Counter((i, *_measures(t)) for i, t, _ in rows))
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)


def test_host_lines_deplete_banners_but_not_copies(spark):
    banner = [" ".join(f"Banner{k} w{i}" for i in range(30)) for k in range(3)]
    rows = [(i, prose(i, 80) + "\n" + banner[i % 3], "a") for i in range(100)]
    rows += [(200 + i, "\n".join([*banner, f"unlike {i}"]), "a") for i in range(3)]
    rows += [(300 + i, prose(999, 120), "a") for i in range(60)]
    rows += [(400, "\n".join(banner), "b")]
    kept = {r.doc_id for r in quality_rules.quality_rules(documents(spark, rows)).filter("kept").collect()}
    assert kept == {i for i, _, _ in rows} - {200, 201, 202}
    good = quality_rules.keep_good(documents(spark, rows))
    assert good.columns == documents(spark, rows).columns and {r.doc_id for r in good.collect()} == kept


def test_documents_made_up_of_common_lines_are_told_apart(spark):
    shared = [" ".join(f"Shared {k} w{i}" for i in range(30)) for k in "abcdefghij"]
    rows = [(i, "\n".join([*shared, f"own {prose(i, 6, line=6)}"]), "a") for i in range(200)]
    # A banner on different documents, one of which has many copies.
    rows += [(1000 + i, f"{shared[0]}\n{prose(2000 + i, 80)}", "b") for i in range(100)]
    rows += [(1200 + i, f"{shared[0]}\n{prose(3000, 80)}", "b") for i in range(200)]
    # Many copies of one document share all their lines, which are no banners.
    rows += [(1500 + i, prose(4000, 80), "c") for i in range(60)]
    df = documents(spark, rows)
    common = Counter(r.host for r in quality_rules.common_lines(df, "source", 20, 0.05).collect())
    assert common == {"a": 10, "b": 1}
    assert {r.doc_id for r in quality_rules.quality_rules(df).filter("kept").collect()} == {i for i, _, s in rows if s != "a"}


def _kept_by_host_lines(rows, min_documents, max_share, min_left):
    """Ids of the rows with enough of their characters outside the host's common lines, by comparing all texts of a host."""
    def lines(text):
        return [" ".join(_words(re.sub("[0-9]", "0", x.lower()))) for x in (text or "").split("\n") if _words(x)]

    common = {}
    for host in {h for _, _, h in rows}:
        texts = [set(lines(t)) for t in {t for _, t, h in rows if h == host} if lines(t)]
        carried = Counter(x for t in texts for x in t)
        told_by = [min((xxhash.xxh64_intdigest(x, 42) + 2**63) % 2**64 for x in own) if (own := {x for x in t if carried[x] < min_documents}) else None for t in texts]
        documents_of = {x: len({k for k, t in zip(told_by, texts, strict=True) if x in t}) for x in carried if carried[x] >= min_documents}
        common[host] = {x for x, n in documents_of.items() if n >= min_documents and n > max_share * len(set(told_by))}
    left = [(i, sum(len(x) for x in lines(t) if x not in common[h]), sum(map(len, lines(t)))) for i, t, h in rows]
    return Counter(i for i, own, every in left if not every or own / every >= min_left)


def test_host_lines_equal_comparing_all_texts(spark):
    draw = random.Random(5)
    shared = [prose(k, 8, line=99) + f" {k}" for k in range(12)]
    rows = [(i, "\n".join([*draw.sample(shared, draw.randrange(4)), *draw.choices(shared, k=i % 3 // 2), *prose(i, i % 40, line=9).split("\n")]),
             draw.choice(["a", "b", None])) for i in range(300)]
    # Copies under their own id, under another, and on another host.
    rows += rows[:40] + [(1000 + i, t, h) for i, t, h in rows[40:90]] + [(2000 + i, t, "b") for i, t, _ in rows[90:120]] + ODD
    limits = {"min_documents": 6, "max_share": 0.1, "min_left": 0.5}
    got = quality_rules.quality_rules(documents(spark, rows), min_words=0, max_repeated=2.0, **limits)
    kept = _kept_by_host_lines(rows, **limits)
    assert Counter(r.doc_id for r in got.filter("kept").collect()) == kept and 50 < kept.total() < len(rows) - 50


def test_few_common_lines_are_taken_to_the_documents(spark):
    rows = [(i, prose(i, 80) + "\nthe same banner", "a") for i in range(60)]
    plan = quality_rules.quality_rules(documents(spark, rows))._jdf.queryExecution().executedPlan().toString()
    # Going up from the lines, the common ones are joined before anything is shuffled.
    above = plan[:plan.index("Generate explode")]
    assert above.rindex("BroadcastHashJoin") > above.rindex("Exchange hashpartitioning")


# Line runs

def _dedup(rows, min_words):
    """Delete every line that lies in a run that an earlier place holds, trying all runs."""
    rows = sorted(rows)
    kept, sequences = {}, [[(n, x.strip(), len(_words(x))) for n, x in enumerate(t.split("\n")) if _words(x)] for _, t in rows]
    first = {}
    for d, lines in enumerate(sequences):
        gone = set()
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                if sum(x[2] for x in lines[i:j + 1]) < min_words:
                    continue
                at = first.setdefault(tuple(x[1] for x in lines[i:j + 1]), (d, lines[i][0], lines[j][0]))
                if at[0] != d or lines[i][0] > at[2]:
                    gone |= set(range(lines[i][0], lines[j][0] + 1))
        kept[rows[d][0]] = "\n".join(x for n, x in enumerate(rows[d][1].split("\n")) if n not in gone)
    return kept


@pytest.mark.parametrize("seed", range(3))
def test_line_runs_equal_trying_all_runs(spark, seed):
    draw = random.Random(seed)
    lines = [" ".join(["x%d" % k] * draw.choice([1, 2, 3, 5, 11])) for k in range(9)] + ["", "  "]
    rows = [(i, "\n".join(draw.choice(lines) for _ in range(draw.randint(1, 14)))) for i in range(30)]
    got = line_dedup.dedup_lines(documents(spark, [(i, t, "a") for i, t in rows]), min_words=7).collect()
    assert {r.doc_id: r.text for r in got} == _dedup(rows, 7)


def test_line_dedup_takes_odd_rows(spark):
    passage = prose(5, 60)
    rows = [*ODD, (1, prose(1, 30) + "\n" + passage, "a"), (2, passage + "\n" + prose(2, 30), "a"), (3, passage, "a")]
    df = documents(spark, rows)
    got = line_dedup.dedup_lines(df)
    assert got.columns == [*df.columns, "lines_removed", "emptied"]
    by_id = {r.doc_id: r for r in got.collect()}
    assert got.count() == len(rows) and by_id[901].text is None and by_id[904].lines_removed == 0
    assert by_id[1].text == rows[-3][1] and by_id[2].text == prose(2, 30) and by_id[2].n_chars == len(prose(2, 30))
    assert by_id[3].emptied and by_id[3].text == ""
    assert line_dedup.dedup_lines(df.limit(0)).count() == 0


# Mixing

def _targets(sizes, weights, share, most):
    """Share out by weight again and again, fixing the sources above their limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, full = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in full]
        split = {s: (left - sum(full.values())) * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if split[s] > most * sizes[s] + 1e-9}
        if not over:
            return full | split
        full |= over


def test_mix_reaches_the_targets(spark):
    draw = random.Random(1)
    rows = [(i, prose(i, draw.randint(0, 120)), draw.choice(["a", "a", "a", "b", "c", "é", "Z", "d"])) for i in range(400)]
    rows += [*ODD, (950, prose(7, 3000), "only")]
    df = documents(spark, rows)
    got = mixing.mix(df).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(_words(text))
    expected = _targets(sizes, (3, 1, 2), 1.5, 2.0)
    for r in got:
        assert r.source_size == sizes[r.source] and 0 <= r.taken <= 2 * r.size
        assert math.isclose(r.target, expected[r.source], abs_tol=1e-6)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    again = mixing.mix(df.repartition(7)).collect()
    assert Counter((r.doc_id, r.size, r.taken) for r in again) == Counter((r.doc_id, r.size, r.taken) for r in got)
    documents_out = mixing.mixed_documents(df)
    assert documents_out.columns == [*df.columns, "epoch"]
    assert mixing.mix(df.limit(0)).count() == 0


def test_mix_prefers_good_documents(spark):
    rows = [(i, ("clean words here " if i % 2 else "|| ## || ## ") * 10, "abc"[i % 3 if i % 30 else 0]) for i in range(3000)]
    got = mixing.mix(documents(spark, rows), weights=(1,), share=0.3).collect()
    good = sum(r.taken > 0 for r in got if r.doc_id % 2)
    assert good > 2 * sum(r.taken > 0 for r in got if not r.doc_id % 2)


# Benchmark passages

def test_changed_benchmark_passages_are_found(spark):
    items = [(k, prose(5000 + k, 35)) for k in range(20)] + [(90, None), (91, ""), (92, "too short")]
    draw, rows, leaked = random.Random(3), [], set()
    for i in range(200):
        text = prose(i, 90)
        if i % 4 == 0:
            words = items[i % 20][1].split()
            for at in draw.sample(range(35), 4):
                words[at] = "changed"
            text, _ = f"{text}\n{' '.join(words).upper()}, {prose(i + 700, 20)}", leaked.add((i, i % 20))
        rows.append((i, text, "a"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    df = documents(spark, rows + ODD)
    got = decontamination.contaminated(df, bench).collect()
    assert {(r.id, r.item_id) for r in got} == leaked
    clean = decontamination.clean_documents(df, bench)
    assert clean.columns == df.columns and clean.count() == len(rows) + len(ODD) - len(leaked)
    assert decontamination.contaminated(df, bench.limit(0)).count() == 0


def test_no_overlap_within_the_limit_is_missed(spark):
    """Every way to change as many tokens as the limit allows, in items of 10 to 16 tokens."""
    rows, items, expected = [], [], set()
    for size in range(10, 17):
        words = prose(6000 + size, size, vocabulary=2700).split()
        items.append((size, " ".join(words)))
        for changed in combinations(range(size), size // 5):
            rows.append((len(rows), " ".join("changed" if i in changed else w for i, w in enumerate(words)), "a"))
            expected.add((len(rows) - 1, size))
    long = prose(7000, 60).split()
    items.append((60, " ".join(long)))
    for first in range(5):
        rows.append((len(rows), " ".join("changed" if i % 5 == first else w for i, w in enumerate(long)), "a"))
        expected.add((len(rows) - 1, 60))
    for bench in (items, items[-2:]):
        got = decontamination.contaminated(documents(spark, rows), spark.createDataFrame(bench, "item_id long, text string")).collect()
        assert {(r.id, r.item_id) for r in got} == {(i, item) for i, item in expected if item in dict(bench)}


# SimHash

def _fingerprint(text):
    w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = _words(w)
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_comparing_all_pairs(spark):
    draw, rows = random.Random(2), []
    for i in range(60):
        words = prose(i, 150).split()
        for copy in range(draw.choice([1, 1, 2, 6])):
            text = words.copy()
            for _ in range(copy):
                text[draw.randrange(150)] = "CHANGED"
            rows.append((len(rows) * 7 % 1009, " ".join(text), "a"))
    rows += ODD + [(905, "É two", "a"), (906, "é TWO", "a")]
    prints = [_fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert (Counter((r.id, r.fingerprint, r.component_id) for r in got)
            == Counter((rows[i][0], f"{prints[i]:016x}", least[group[i]]) for i in range(len(rows))))
    kept = simhash.one_of_each(documents(spark, rows)).collect()
    assert {r.doc_id for r in kept if r.doc_id is not None} == {x for x in least.values() if x is not None}


def test_one_row_of_each_group_stays(spark):
    text = prose(1, 200)
    rows = [(5, text, "a"), (5, text, "a"), (5, text, "b"), (5, f"{text}\n", "a"), (7, text, "a"), (None, text, "a"),
            (None, prose(2, 200), "a"), (None, prose(2, 200), "a"), (None, prose(2, 200) + " ", "b"), (None, prose(3, 200), "a")]
    kept = simhash.one_of_each(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.text.strip()) for r in kept) == {(5, text): 1, (None, prose(2, 200)): 1, (None, prose(3, 200)): 1}


def test_bit_sliced_distances_equal_counting_bits():
    import numpy as np

    draw = np.random.default_rng(0)
    seed = draw.integers(0, 2**64, 3, dtype=np.uint64)
    many = np.array([int(draw.choice(seed)) ^ sum(1 << int(b) for b in draw.integers(0, 64, draw.integers(0, 7))) for _ in range(200)], dtype=np.uint64)
    blocks = simhash.planes([many], [4])
    for radius in (0, 1, 3, 5):
        found = simhash.within(many, blocks, np.repeat(np.arange(200), 4), np.tile(np.arange(4), 200), radius)
        bits = np.unpackbits(found.view(np.uint8), bitorder="little").reshape(200, 256)[:, :200]
        assert (bits == (np.bitwise_count(many[:, None] ^ many[None]) <= radius)).all()


def test_links_do_not_depend_on_the_size_of_the_parts(spark):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(4)] + [0]
    # Made-up fingerprints: most lie around few centres, so that their buckets are cut into many parts.
    prints = sorted({draw.choice(centres) ^ sum(1 << b for b in draw.sample(range(24), draw.randrange(7))) for _ in range(400)})
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "print long")

    def groups(pairs):
        group = {p: p for p in prints}
        for a, b in pairs:
            one, two = group[a], group[b]
            group = {p: min(one, two) if g in (one, two) else g for p, g in group.items()}
        return group

    expected = groups((a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3)
    assert 1 < len(set(expected.values())) < len(prints)
    for part in (7, 100, simhash.PART):
        found = [(r.a % 2**64, r.b % 2**64) for r in simhash.links(table, 3, part).collect()]
        assert groups(found) == expected
