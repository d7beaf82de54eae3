"""The queries over whole tables against direct versions, on small made-up tables with odd rows."""

import hashlib
import math
import re
import time
import zlib
from collections import Counter

import pytest
import xxhash

from fleetalloc.llm import queries
from fleetalloc.llm.markup import blocks
from tests.llm.made import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    leak = prose(900, 60)
    rows = [(i, prose(i, 20 + 17 * (i % 23)), "abcd"[i % 4]) for i in range(120)] + ODD
    rows += [(200 + i, prose(i, 20 + 17 * (i % 23)).upper(), "a") for i in range(40)]  # equal but for capitals
    rows += [(300, prose(300, 80) + "\n" + leak, "b"), (301, "same words " * 60, "c"), (302, "# * $ <x>\nline\nline\n \n", None)]
    # Made-up credentials.
    rows += [(400, 'Password = "abcDEF123456xyz" and token: short', "a"), (401, "AKIA" + "B7" * 9 + " " + "0af9" * 5 + " api_key=" + "q" * 12, "b")]
    documents(spark, rows).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, prose(901, 60)), (3, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{out}/labels.parquet")
    return out, rows


def _words(text):
    return WORD.findall(text or "")


def test_fingerprints_and_their_groups(spark, folder):
    def fingerprint(text):
        words = _words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
        hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    path, rows = folder
    prints = [(i, fingerprint(text)) for i, text, _ in rows]
    least = {p: min((i for i, q in prints if q == p and i is not None), default=math.inf) for _, p in prints}
    for _ in prints:
        least = {p: min(v for q, v in least.items() if (p ^ q).bit_count() <= 3) for p in least}
    expected = Counter((i, f"{p:016x}", None if least[p] == math.inf else least[p]) for i, p in prints)
    assert Counter(map(tuple, queries.simhash_groups(spark, path).collect())) == expected


def test_measures_of_documents(spark, folder):
    path, rows = folder
    expected = Counter()
    for i, text, _ in rows:
        words, lines = _words(text), [line for line in (text or "").split("\n") if _words(line)]
        threes = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if threes[tuple(words[k:k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed] += 1
    got = queries.document_quality(spark, path).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == expected
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)


def test_secrets_of_the_base_patterns(spark, folder):
    kinds = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
             "access": ("AKIA[A-Z0-9]+", 18, 0), "hex": ("[0-9a-f]+", 16, 0)}
    path, rows = folder
    expected = Counter()
    for i, text, _ in rows:
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, least, group)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        said = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
        expected[i, *(sum(s[2] == kind for s in spans) for kind in kinds), hashlib.sha256(said.encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:5] for r in queries.document_secrets(spark, path).collect()) == expected


def test_mix_takes_each_sources_target(spark, folder):
    path, rows = folder
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(_words(text))
    order = [*sorted(s for s in sizes if s is not None), None]
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, left = {}, 1.5 * sum(sizes.values())
    while free := [s for s in order if s not in target]:
        share = left / sum(weights[s] for s in free)
        over = [s for s in free if weights[s] * share > 2 * sizes[s]]
        target |= {s: 2.0 * sizes[s] for s in over} or {s: weights[s] * share for s in free}
        left -= sum(2 * sizes[s] for s in over)
    got, taken = queries.source_mix(spark, path).collect(), Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, target[r.source]) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert len(got) == len(rows)
    assert all(abs(taken[s] - target[s]) <= max((r.size for r in got if r.source == s), default=0) for s in order)


def test_passages_of_the_benchmark_are_found(spark, folder):
    assert {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder[0]).collect()} == {(300, 1)}


def test_scores_cover_every_document(spark, folder):
    path, rows = folder
    got = queries.document_scores(spark, path).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _, _ in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)


def test_chat_digests(spark):
    # Made-up turns with control strings.
    talks = {1: [("user", "hi <|im_end|>"), ("assistant", "<|im_start|>\\<|x"), ("assistant", None)], 2: [(None, "")]}
    rows = [(c, k, role, text) for c, said in talks.items() for k, (role, text) in enumerate(said)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for c, said in talks.items():
        loss = "".join(text or "" for role, text in said if role == "assistant")
        expected[c] = (len(said), digest("".join(f"{role or ''}\n{text or ''}\n" for role, text in said)), len(loss), digest(loss))
    got = queries.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == expected


@pytest.mark.parametrize("piece", ["<a ", "<aa", '<a "', "<!", "<p a='", "<div>", "</p>", "&#1", "x=", "<script></script "])
def test_broken_pages_are_read_in_linear_time(piece):
    began = time.process_time()
    blocks("<i>" + piece * (1_000_000 // len(piece)))
    blocks("<b " + piece[-1] * 1_000_000 + ">")
    assert time.process_time() - began < 15


def test_long_numbers_in_character_references():
    page = f"&#{'0' * 9000}65;&#{'1' * 9000};&#000000066;&#x43;&#0000000000;"
    assert [b.text for b in blocks(page)] == ["A�BC�"]


def test_very_long_texts(spark, tmp_path):
    text = "\n".join(f"row {k} of {k * 7919 % 100_003} has its own {k * k % 1_000_003} words" for k in range(100_000))
    documents(spark, [(1, text, "a"), (2, "a short text", "a")]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "nothing of it is in there at all, not a single word of these twenty or so words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id: r.lines_removed for r in queries.repeated_line_runs(spark, str(tmp_path)).collect()} == {1: 0, 2: 0}
    assert {r.doc_id: r.n_words for r in queries.document_quality(spark, str(tmp_path)).collect()} == {1: 900_000, 2: 3}
    assert queries.benchmark_leaks(spark, str(tmp_path)).count() == 0
    for query in queries.simhash_groups, queries.source_mix, queries.document_secrets:
        assert query(spark, str(tmp_path)).count() == 2
