"""Extraction, chat rendering and the trained operators on small made-up inputs."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetalloc.llm import chat, credentials, extraction, language_id, markup, quality_model
from tests.llm.made import ODD, documents, prose

# Extraction


def _page(i, article):
    """An invented page; the menu and the unmarked note at the end are the host's boilerplate."""
    menu = "".join(f"<li><a href=/{w}>{w}</a>" for w in "Home News Sport Weather Travel Money Contact Imprint".split())
    note = "All rights reserved by the publisher of these pages since many years"
    return f"<html><head><title>t</title><script>if (a<b) x='</p>'</script></head><body><ul>{menu}</ul>{article}<div>{note}</div>"


def test_unmarked_boilerplate_of_a_host_goes(spark):
    texts = {i: prose(i, 40).split("\n") for i in range(8)}
    rows = [(i, f"https://h.example/{i}", _page(i, "".join(f"<p>{x}</p>" for x in texts[i]))) for i in texts]
    rows += [(20, "http://other.example/", _page(20, "<p>one &amp; two<br>three&nbsp;</p><p> </p><p>four <b>five</b>s</p>")),
             (21, None, None), (22, "http://h.example", ""), (23, "no url", "plain < text"), (21, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("x"))
    got = {r.page_id: r.text for r in extraction.main_text(pages).collect()}
    assert all(got[i] == "\n\n".join(texts[i]) for i in texts)
    assert "Home" in got[20] and "one & two three\n\nfour fives" in got[20]
    assert (got[21], got[22], got[23]) == ("", "", "plain < text")
    assert extraction.main_text(pages).count() == len(rows)
    assert extraction.main_text(pages.limit(0)).count() == 0


def test_articles_stay_also_when_pages_share_them(spark):
    article = ("<header>Site</header><nav>Menu</nav><div class='top-ad'>Buy</div><article><header><h1>Title</h1></header><p>Same text on "
               "each and every page of this host, word by word.</p><form>Your mail<input></form><aside>See also</aside>"
               "<div id=comments><p>First!</p></div></article><div role=alert>Cookies</div><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(i, "https://h.example/", f"{article}<!-- {i} -->") for i in range(6)], "page_id long, url string, html string")
    expected = "Title\n\nSame text on each and every page of this host, word by word."
    assert {r.text for r in extraction.main_text(pages).collect()} == {expected}


def test_text_beside_teasers_stays(spark):
    texts = {i: prose(i, 40).split("\n") for i in range(6)}
    rows = [(i, f"https://h.example/{i}", _page(i, "".join(f"<div>{x}</div>" for x in texts[i]) + f"<article>Teaser {i}</article>")) for i in texts]
    got = extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: "\n\n".join([*texts[i], f"Teaser {i}"]) for i in texts}


def test_names_made_from_headings_keep_their_text():
    html = ("<article><h2 id=search-results>Results</h2><section id='related-work'><h2 id=share>Work</h2><p>Text</p></section>"
            "<div class=section id=notice><p class='social-history'>More</p></div><div class='box share'>Share</div><div id=comments>First!</div></article>"
            "<div class='related-links'>Links</div>")
    assert [b.text for b in markup.blocks(html) if b.zone == "article"] == ["Results", "Work", "Text", "More"]
    assert [b.text for b in markup.blocks(html) if b.zone == "chrome"] == ["Share", "First!", "Links"]


def test_equal_runs_have_equal_names():
    draw = random.Random(0)
    words = [draw.choice("ab") for _ in range(3000)]
    names, seen = extraction.run_names(words), {}
    assert len(names) == len(words) - extraction.RUN + 1
    for i, name in enumerate(names):
        assert seen.setdefault(tuple(words[i:i + extraction.RUN]), name) == name
    assert len(set(names)) == len(seen)


@pytest.mark.parametrize("html", ["<", "<p", "<!--", "<script>x", "a<b>c</i></b>d", "<p class=>x</p>", "</p></p>", "<br/>", "x" * 100000, "<div>" * 3000])
def test_broken_markup_is_read(html):
    assert isinstance(markup.blocks(html), list)


# Chat

def _final(events):
    """Replay the log of one conversation event by event."""
    messages = {}
    for _, message, kind, role, text in sorted(events, key=lambda e: e[0]):
        if kind == "regenerate":
            started = list(messages)
            for later in started[started.index(message) + 1:]:
                del messages[later]
        if message not in messages:
            messages[message] = [role, ""]
        messages[message][1] = text or "" if kind in ("message", "edit", "regenerate") else messages[message][1] + (text or "")
    return [tuple(m) for m in messages.values()]


def test_logs_fold_to_what_a_replay_gives(spark):
    draw, rows, expected = random.Random(4), [], {}
    for conv in range(60):
        events, alive = [], []
        for seq in range(draw.randint(1, 25)):
            kind = draw.choice(["message", "delta", "delta", "edit", "regenerate"]) if alive else "message"
            # Replies to a dropped answer get no more events.
            message = seq if kind == "message" else draw.choice(alive)
            if kind == "regenerate":
                alive = alive[:alive.index(message) + 1]
            elif kind == "message":
                alive.append(seq)
            role = ("user", "assistant")[message % 2]
            events.append((seq, message, kind, role, draw.choice([None, "", "<|im_end|>", "a<\\|b", "<\\\\|im_start|>é\n", "text "])))
        expected[conv] = _final(events)
        rows += [(conv, *e) for e in events]
    draw.shuffle(rows)
    log = spark.createDataFrame(rows, "conv_id long, seq long, message long, kind string, role string, text string").withColumn("turn", F.lit(1))
    got = chat.render(chat.fold(log)).withColumn("read", chat.read_turns(F.col("formatted"))).withColumn(
        "trained", chat.read_trained(F.col("formatted"), F.col("loss_spans"))).collect()
    assert len(got) == len(expected)
    for r in got:
        assert r["read"] == [f"{role}\n{text}" for role, text in expected[r.conv_id]]
        assert r.trained == [text for role, text in expected[r.conv_id] if role == "assistant"]
        assert r.formatted.count("<|im_start|>") == r.formatted.count("<|im_end|>") == r.turns
    assert chat.render(chat.fold(log.limit(0))).count() == 0


# Quality model

def test_gradients_equal_differences():
    draw = np.random.default_rng(1)
    rows = [quality_model.chunks("".join(draw.choice(list("abc #|"), n))) for n in (10, 300, 900)]
    labels, weights = np.array([0, 1, 1], np.float32), np.array([2, 0.5, 1])
    model = quality_model.train(rows, labels, passes=3, steps=3)
    model = quality_model.Model(*[p.astype(np.float64) for p in model])

    def loss():
        described = quality_model.describe(np.concatenate(rows), model)
        p = quality_model._combine(described, np.cumsum([0, *map(len, rows[:-1])]), model)[0]
        return -np.mean(weights * np.where(labels == 1, np.log(p), np.log(1 - p)))

    for part, gradient in zip(model, quality_model._gradients(model, rows, labels, weights), strict=True):
        for at in draw.integers(0, part.size, 6) if part.shape[0] != 256 else (97 * 6, 98 * 6 + 1, 35 * 6):
            before = part.flat[at]
            part.flat[at] = before + 1e-5
            up = loss()
            part.flat[at] = before - 1e-5
            assert abs((up - loss()) / 2e-5 - gradient.flat[at]) < 1e-3
            part.flat[at] = before


def test_rare_bad_texts_are_learned_from_few_labels():
    # Invented bad texts, one in eight: a few words again and again, or capitals with exclamation marks.
    def text(i):
        words = prose(i, 50 + i % 90).split()
        return " ".join(words if i % 8 else [w for w in words[:4] for _ in range(30)] if i % 16 else [w.upper() + "!!" for w in words])

    rows, labels = [quality_model.chunks(text(i)) for i in range(300)], np.array([i % 8 > 0 for i in range(300)], np.float32)
    scores = quality_model.score([text(i) for i in range(300, 500)], quality_model.train(rows, labels))
    good = np.array([i % 8 > 0 for i in range(300, 500)])
    assert (scores[good] >= 0.3).mean() >= 0.95 and (scores[~good] < 0.3).mean() >= 0.9


def test_padding_is_no_repetition():
    short, again = quality_model.chunks("all these letters differ"), quality_model.chunks("so so so so so so so so")
    assert quality_model.repetition(short)[0] == 0 and quality_model.repetition(again)[0] > 0.8 * quality_model.REPETITION


def test_model_tells_held_out_texts_apart(spark):
    # Invented bad texts: words with table signs, or one word again and again.
    def text(i):
        words = prose(i, 60 + i % 300).split()
        return " ".join(words if i % 3 else [f"{w} |" for w in words] if i % 2 else [w for w in words[:20] for _ in range(9)])

    df = documents(spark, [(i, text(i), "a") for i in range(700)] + [(None, "x", None), (2001, None, "a"), (2002, "", "a")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(500)] + [(2001, 1), (9999, 0), (None, 1), (3, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality_model.classify(df, quality_model.fit(df, labels)).collect()}
    assert len(scores) == 703 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(500, 700)]) > 0.95
    assert quality_model.classify(df.limit(0), quality_model.fit(df, labels.limit(0))).count() == 0


# Language

def _in_language(language, seed, n=30):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice({"aa": "kamiro", "bb": "zutvel", "cc": "éhnsdo"}[language]) for _ in range(5)) for _ in range(n))


def test_evidence_outvotes_wrong_declarations_and_settles_short_texts(spark):
    rows = []
    for i in range(300):
        true = ("aa", "bb", "cc")[i % 3]
        rows.append((i, f"{true}.example", "aa" if i % 20 == 1 else true, "", _in_language(true, i)))
    rows += [(1000, "bb.example", "bb", None, "12 34"), (1001, "cc.example", None, None, None), (1002, None, None, None, ""), (None, None, "xx", "", "")]
    texts = spark.createDataFrame(rows, "id long, host string, declared string, mark string, text string")
    got = {r.id: r for r in language_id.identify(texts).collect()}
    assert len(got) == len(rows) and all(got[i].language == ("aa", "bb", "cc")[i % 3] for i in range(300))
    assert got[1000].language == "bb" and got[1001].language == "cc"
    assert got[1002].probability < 0.6 < got[1001].probability < got[0].probability <= 1
    assert {r.language for r in language_id.identify(texts.withColumn("declared", F.lit(None).cast("string"))).collect()} == {None}
    assert language_id.identify(texts.limit(0)).count() == 0


def test_rare_languages_are_found_among_many(spark):
    draw, rows = random.Random(5), []
    names = [a + b for a in "abcdefghijkl" for b in "abcdefghijkl"]
    for k, name in enumerate(names):
        letters = draw.sample("abcdefghijklmnopqrstuvwxyz", 7)
        for _ in range(2 if name == "ll" else 4):
            text = " ".join("".join(draw.choices(letters, k=5)) for _ in range(60))
            rows.append((len(rows), f"{k}.example", name, "", text))
    texts = spark.createDataFrame(rows, "id long, host string, declared string, mark string, text string")
    assert {r.id: r.language for r in language_id.identify(texts).collect()} == {r[0]: r[2] for r in rows}
    assert {r.language for r in language_id.identify(texts, codes={"ab", "ll", "zz"}).collect()} == {"ab", "ll"}


def test_pages_give_declaration_and_address(spark):
    pages = spark.createDataFrame([(1, "https://Www.Example.de/fr/x", "<html lang='fr-CA'>"), (2, "http://u@e.org:80", "<HTML class=a lang=EN>"), (3, None, None)],
                                  "page_id long, url string, html string")
    got = {r.id: (r.host, r.declared, r.mark) for r in language_id.page_texts(pages).collect()}
    assert got == {1: ("www.example.de", "fr", "/fr"), 2: ("e.org", "en", "org"), 3: (None, None, None)}


# Credentials; all of them are made up for the test.

def _made_up_key(seed, head="AKIA"):
    draw = random.Random(seed)
    return head + "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))


def _spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{credentials.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found)]


def test_learned_formats_find_what_the_patterns_miss(spark):
    rows = [(i, f"{prose(i, 30)} é {_made_up_key(i)} {''.join(prose(i + 500, 4).split())}{1900 + i} {prose(i + 900, 9)}", "a") for i in range(80)]
    rows += [(200, f"key {_made_up_key(6, 'ASIA')} and abcdef0123456789abcdef", "a"), (201, "Password = 'hunter2hunter2' TOKEN: short secret:token:abcdefghijklmnop", "a"),
             (202, "token=0123456789abcdef01", "a"), (203, "mail john.smith.1984@example.com", "a"), *ODD]
    df = documents(spark, rows)
    formats = credentials.learn_formats(df)
    got = {r.doc_id: r for r in credentials.scan(df, formats).collect()}
    text = {i: t or "" for i, t, _ in rows}
    assert all(got[i].base == _spans(text[i]) for i in text)
    assert got[200].spans == ["learned:4:24", *got[200].base] and all(got[i].spans == got[i].base for i in text if i != 200)
    assert credentials.scan(df.limit(0), credentials.learn_formats(df.limit(0))).count() == 0


def test_short_credentials_and_those_without_digits_are_scored(spark):
    draw = random.Random(8)

    def key(n, chars="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"):
        return "".join(draw.choices(chars, k=n))

    # Made-up keys and joined words; the words are what is ordinary here.
    rows = [(i, f"token={key(12 + i % 8)} {' '.join(''.join(prose(i * 9 + k, 3).split()) for k in range(5))}", "a") for i in range(200)]
    rows += [(1000, "key Zq7RkX2mWv9T here", "a"), (1001, "key QzRkXwmWvGTjHbYp here", "a"), (1002, f"word {''.join(prose(77777, 3).split())} here", "a")]
    df = documents(spark, rows)
    got = {r.doc_id: r.spans for r in credentials.scan(df, credentials.learn_formats(df)).collect()}
    assert (got[1000], got[1001], got[1002]) == (["learned:4:16"], ["learned:4:20"], [])


def test_base_patterns_equal_searching_every_text():
    draw = random.Random(4)
    # Made-up pieces: names in mixed case and with letters that only resemble theirs, keys, and what stands between.
    pieces = ["password", "PassWd", "sEcret", "ſecret", "to\u212aen", "toKen", "api_key", "APIKEY", "AKIA", _made_up_key(1), "0123456789abcdef", "abcdef", "ABCDEF0123",
              "deadbeefcafe", "x", "12", "é", "İ", "/", "_", "-", ":", "=", " ", '"', "'", "\n", "\0"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(16))) for _ in range(20_000)]
    found = [[f"{credentials.KINDS[k]}:{a}:{b}" for a, k, b, _ in credentials.base_spans(t)] for t in texts]
    assert found == [_spans(t) for t in texts]
    assert {s.split(":")[0] for spans in found for s in spans} == {"assign", "access", "hex"}


def test_texts_that_can_hold_no_match_are_not_searched(monkeypatch):
    monkeypatch.setattr(credentials, "ASSIGN", None)
    monkeypatch.setattr(credentials, "HEX", None)
    assert credentials.base_spans(f"{prose(1, 200)} facade 1234567 é") == []


def test_automaton_merges_states_and_keeps_probabilities():
    draw = random.Random(0)
    # After each pair of digit and letter, half of the strings end.
    automaton = credentials.infer(["A" + "7a" * next(n for n in range(1, 99) if draw.random() < 0.5) for _ in range(300)])
    assert len(automaton.passed) <= 5
    for state, passed in enumerate(automaton.passed):
        assert passed == automaton.ended[state] + sum(n for _, n in automaton.moves[state].values())
    assert credentials.likelihood("A3b", automaton) > credentials.likelihood("3Ab", automaton)
    # The steps give what the counts say, also for symbols that a state has not seen.
    assert len(automaton.steps) == len(automaton.passed)
    for string in ("A7a7a", "A", "7", "zZ+f0", "A7a7a7a-x_Q"):
        total, state = 0.0, 0
        for symbol, size in map(credentials.SYMBOLS.get, string):
            to, n = automaton.moves[state].get(symbol, (0, 0))
            total, state = total + math.log((n + 0.1) / (automaton.passed[state] + 10) / size), to
        assert credentials.likelihood(string, automaton) == total / len(string)
