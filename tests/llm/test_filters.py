"""URL rules, main texts, languages, quality, credentials and benchmark leaks on small tables."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.llm import secrets
from logweave.llm.benchmark_leaks import find_leaks, without_leaks
from logweave.llm.languages import fit_languages, with_language
from logweave.llm.main_text import extract_main_text, main_text
from logweave.llm.quality_rules import (Rule as QualityRule, base_measures, by_rejection_per_cost, judge_quality,
                                         prose_rules)
from logweave.llm.secrets import REDACTED, common_words, find_secrets, redact_secrets
from logweave.llm.url_rules import CRAWL_RULES, Rule, RuleTrie, judge_urls

ENGLISH = "the quick brown fox jumps over the lazy dog and then the other dog runs away with the bone "
GERMAN = "der schnelle braune Fuchs springt über den faulen Hund und dann läuft der andere Hund davon "


def documents(spark, texts, **columns):
    extra = "".join(f", {name} string" for name in columns)
    rows = [(n, text, *(values[n] for values in columns.values())) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string{extra}")


def test_url_rules(spark):
    cases = {
        "https://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://notexample.net/fr/a": ("notexample.net", "/fr/a", "net/fr/", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.org#/es/": ("a.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(url, "old") for url in cases], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, CRAWL_RULES).collect()}
    assert got == cases


def test_many_url_rules_in_one_folder():
    ends = [f"{n:x}" for n in range(3000)]
    trie = RuleTrie([Rule("a.org", f"/p/{end}", "block") for end in ends] + [Rule("a.org", "/p/q/", "allow")])
    for segment in ("", "zz", "ab", "abcdef", "bb7", "bb8", "q"):
        fits = [end for end in ends if segment.startswith(end)]
        want = (f"a.org/p/{max(fits, key=len)}", "block") if fits else (None, None)
        assert trie.find("www.a.org", f"/p/{segment}") == want


def test_main_text(spark):
    story = "<p>" + "Words of the <b>story</b> &amp; more. " * 9 + "</p>"
    page = ("<html><head><title>T</title><script>if (a<b) x='<p>'</script></head><body><nav><a>Home</a></nav>"
            f"<div class='cookie-notice'>{story}</div><div id=main><h1>Head</h1>{story}<p>Short<br>end.</div>"
            f"<div class='comments'>{story * 3}</div><footer>Foot</footer>")
    body = " ".join(["Words of the story & more."] * 9)
    assert main_text(page) == f"Head {body} Short end."
    sections = f"<article><section>{story}</section><section>{story * 2}</section></article>"
    assert main_text(sections) == " ".join([body] * 3)
    pages = spark.createDataFrame([(None, "x"), ("", "x"), ("just text", "x")], "html string, text string")
    assert [(r.text, r.n_chars) for r in extract_main_text(pages).collect()] == [("", 0), ("", 0), ("just text", 9)]


def test_main_text_within_named_elements():
    story = "<p>" + "Words of the story go on. " * 9 + "</p>"
    body = " ".join(["Words of the story go on."] * 9)
    for name in ("content has-sidebar", "page social", "comments-open"):
        side = "<div class='sidebar'><p>Other things to read.</p></div>"
        assert main_text(f"<div class='{name}'>{story}{side}</div>") == body
        assert main_text(f"<div class='{name}'><article>{story}</article>{side}</div><p>Tagline</p>") == body
    headings = ("<h2 id='related-work'>Related work</h2>", "<h2><span id='Social_effects'>Social effects</span></h2>",
                "<p id='share-of-costs'>Share of costs.</p>")
    assert main_text(f"<article>{story.join(headings)}</article>") == (
        f"Related work {body} Social effects {body} Share of costs.")
    replies = f"<div id='comments'><article class='comment'>{story * 5}</article></div>"
    assert main_text(f"<div id='post'>{story}</div>{replies}") == body
    assert main_text(f"<article>{story}</article>{replies}<div class='popup'>{story * 9}</div>") == body


def test_main_text_of_odd_pages():
    story = "<p>" + "Words of the story go on. " * 9 + "</p>"
    body = " ".join(["Words of the story go on."] * 9)
    for mark in ("<![foo]>", "<![ >", "<![if !IE]>", "<![endif]>", "<!wrong>", "<![CDATA[x]]>"):
        assert main_text(f"{mark}<div>{story}</div>{mark}").startswith(body)
    subscribe = "<form><p>Your name and address</p><input><select><option>Weekly</select></form>"
    assert main_text(f"<form id='aspnetForm'><div>{story}</div><div id='SIDEBAR'><p>Other things.</p></div></form>") == body
    assert main_text(f"<div>{story}</div>{subscribe}") == body
    started = time.perf_counter()
    main_text("<div><header>menu</i>" * 20_000 + story)
    assert time.perf_counter() - started < 5  # about a second; far more if it grew with the square


def test_many_languages(spark):
    """70 made-up languages, each with words of its own."""
    draw = random.Random(7)
    words = {f"l{n:02}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for n in range(70)}
    texts = [" ".join(draw.choices(own, k=80)) for own in words.values()]
    filters = fit_languages(documents(spark, texts, lang=[*words]), "doc_id")
    assert len(filters.languages) == 70
    asked = documents(spark, [" ".join(draw.choices(own, k=20)) for own in words.values()])
    got = {r.doc_id: r.lang_pred for r in with_language(asked, filters).collect()}
    assert [got[n] for n in range(70)] == [*words]


def test_languages(spark):
    docs = documents(spark, [ENGLISH * 3, GERMAN * 3, ENGLISH.upper(), GERMAN[:40], "12 !", None, "", "é"],
                     lang=["en", "de", None, None, None, None, None, None])
    filters = fit_languages(docs, "doc_id")
    got = {r.doc_id: r for r in with_language(docs, filters).collect()}
    assert [got[n].lang_pred for n in range(7)] == ["en", "de", "en", "de", "und", "und", "und"]
    assert got[7].lang_pred in ("de", "en") and all(0 <= r.score <= 1 for r in got.values())
    unlearned = fit_languages(docs.where("false"), "doc_id")
    assert {r.lang_pred for r in with_language(docs, unlearned).collect()} == {"und"}


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measures(spark):
    texts = [None, "", " \n\t", "a b", "a b c a b c", "x\n\nx\n x\nx", "#1 a\u00a0b \x0b& \u2003 c", "é " * 70,
             ENGLISH * 2, " ".join(f"word{n}" for n in range(80)), " ".join(f"word{n}%" for n in range(80))]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in base_measures(docs).collect()}
    for n, text in enumerate(texts):
        assert (got[n].n_words, got[n].word_chars, got[n].n_symbols, got[n].n_dup_lines,
                got[n].n_repeat_words) == plain_measures(text), text
    assert {r.doc_id for r in judge_quality(docs).where("kept").collect()} == {9}


def test_quality_rules_in_order_of_rejection_per_cost(spark):
    docs = documents(spark, ["abc"] * 6 + ["x"] * 3 + [None])
    costly, cheap = F.length("text"), F.lit(1)
    rules = [QualityRule("never", F.col("text") == "", cheap), QualityRule("six, costly", F.col("text") == "abc", costly),
             QualityRule("three, cheap", F.col("text") == "x", cheap), QualityRule("all", F.lit(True), cheap)]
    names = [rule.name for rule in by_rejection_per_cost(docs, rules, "doc_id")]
    assert names == ["all", "three, cheap", "six, costly", "never"]
    assert len(by_rejection_per_cost(base_measures(docs.where("false")), prose_rules(), "doc_id")) == 5


def test_secrets(spark):
    # Made-up credentials and look-alikes.
    secret = "9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a"
    texts = [f'set token = "{secret}" here', f"commit {secret} fixed it", "order 4734663219866878 shipped",
             None, "", "averyveryverylongword " * 3, f"é token = \"{secret}\" and token = \"{secret[::-1]}\""]
    docs = documents(spark, texts)
    found = sorted((r.doc_id, r.first_char, r.n_chars) for r in find_secrets(docs).collect())
    assert found == [(0, 13, 40), (6, 11, 40), (6, texts[6].index(secret[::-1]), 40)]
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[0] == f'set token = "{REDACTED}" here' and secret not in clean[6]
    assert [clean[n] for n in range(1, 6)] == texts[1:6]


def test_common_words_come_from_all_documents(spark):
    rare = {f"seldom{letter}" for letter in "abcdefghijklmnopqrst"}
    texts = ["Often the same"] * 9_980 + [f"often {word}, averyverylongword" for word in rare]
    assert common_words(documents(spark, texts)) == rare | {"often", "same"}


def test_only_the_most_frequent_words_are_collected(spark, monkeypatch):
    monkeypatch.setattr(secrets, "DICTIONARY_WORDS", 2)
    assert common_words(documents(spark, ["once twice twice often often often often"])) == {"twice", "often"}
    assert common_words(documents(spark, ["these five words occur once"])) == set()


def planted_credentials(draw: random.Random) -> tuple[str, str]:
    """A made-up sentence with a mark for the credential, and the made-up credential."""
    letters, digits = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ", "23456789"
    password = "".join(draw.choices(letters + digits + "!$*", k=draw.randint(7, 18))) + draw.choice(digits)
    token = "".join(draw.choices(letters + digits, k=draw.randint(24, 48)))
    only_letters = "".join(draw.choices(letters, k=36))
    return draw.choice([
        ("connect to postgres://admin:{}@db.example/main and wait", password), ("run curl -u bob:{} twice", password),
        ("so the password is {}, they said", password), ("db_password = {}", password), ('"api_key": "{}"', token),
        ("the access key {} works", only_letters), ("export TOKEN={}", token), ("passphrase: {}", password)])


def test_recall_and_false_alarms(spark):
    draw = random.Random(3)
    story = "the quiet river carried every letter home while seven people waited near the harbour".split()
    planted = [planted_credentials(draw) for _ in range(400)]
    clean = ["the password is wrong", "see https://example.org:8080/path", "mail -u root", "password is required here",
             "AbstractRequestHandlerFactoryBuilder is a class", "commit 9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a",
             "call getUserAccountNumberFromRequest first", "it was at http://user:${PASSWORD}@host"] * 20
    around = lambda text: " ".join([*draw.choices(story, k=30), text, *draw.choices(story, k=30)])
    docs = documents(spark, [around(text.format(value)) for text, value in planted] + [around(text) for text in clean])
    done = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    missed = [text for n, (text, value) in enumerate(planted) if value in done[n]]
    alarms = [text for n, text in enumerate(clean, len(planted)) if REDACTED in done[n]]
    assert len(missed) <= 0.05 * len(planted), Counter(missed)
    assert len(alarms) <= 0.05 * len(clean), Counter(alarms)


def test_secrets_after_credential_words(spark):
    # Made-up passwords and keys, and values that only stand for one.
    secrets = {'set password = "{}" here': "hunter2!", "pwd: {} is set": "S3cr3t.pw", "password = {}": "correcthorse",
               '{{"password": "{}"}}': "p@ss w0rd$", "api_key: {}, then": "aB3dE5fG",
               'my token = "{}"': "9f8a7c6b5d4e3f2a1b0c.9d8e7f6a5b4c3d2e1f0a!"}
    others = ["password = ${DB_PASSWORD}", "password: required", "The secret: patience and work", "token = None",
              "password=<password>", "Author: John Smith", "key = 5"]
    docs = documents(spark, [text.format(value) for text, value in secrets.items()] + others)
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert [clean[n] for n in range(len(clean))] == [text.format(REDACTED) for text in secrets] + others
    assert find_secrets(docs).count() == len(secrets)


@pytest.mark.parametrize("short", [False, True])
def test_benchmark_leaks(spark, short):
    item = " ".join(f"Item{n}" for n in range(20))
    changed = item.replace("Item0 ", "other ").lower()
    items = [(1, item), (2, None), (3, "")] + ([(4, "two words")] if short else [])
    texts = [f"before {item} after", f"x {changed} y", " ".join(item.split()[:10]), None, "", item + " " + item,
             "here are two words"]
    docs = documents(spark, texts)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.first_word) for r in find_leaks(docs, table).collect())
    assert got == [(0, 1, 1), (1, 1, 1), (5, 1, 0), (5, 1, 20)] + ([(6, 4, 2)] if short else [])
    assert {r.doc_id for r in without_leaks(docs, table).collect()} == {2, 3, 4} | (set() if short else {6})
    assert find_leaks(docs, table.where("false")).count() == 0


def test_benchmark_leaks_in_shorter_documents(spark):
    words = [f"item{n}" for n in range(30)]
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:5] + ["other"] * 20))],
                                  "item_id long, text string")
    # Of the item's 26 shingles 25, 21, 20 and 23 are left.
    texts = [" ".join(words[1:]), " ".join(words[:25]), " ".join(words[:24]), " ".join(words[:2] + words[3:])]
    got = {r.doc_id: (r.item_id, r.first_word, r.n_words, round(r.similarity, 3))
           for r in find_leaks(documents(spark, texts), table).collect()}
    assert got == {0: (1, 0, 29, 0.962), 1: (1, 0, 25, 0.808), 3: (1, 0, 29, 0.821)}
