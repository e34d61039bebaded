"""Quality ledger, personal data, license scans, URL rules and shards against plain Python."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import pytest

from tidemark.llm import disclosure, licenses, quality_rules, sharding, url_rules

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made-up texts; the addresses, numbers and names belong to nobody.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e a b c d e a b c d e", "x y z v w\n" * 4, "###$$$ %% word",
    "write to a@b.c_d@e.f or x@y, from 1.2.3.4.5.6.7.8 or 300.1.1.1 or 0255.1.1.1",
    "é +1 (706) 555-3138 4644348398010899 or 4644 3483 9801 0899, " + "9" * 20000,
    "+1 (826) 555-4081 143.22.1.9 end", "a" * 20000 + " " + "1 " * 20000,
    "Released under the MIT License. MIT license, mit License!", "Licenced under the Apache Licence, Version 2.0.",
    "This is licensed under the GNU General Public License, version 3.", "long " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[4], (None, "no id here", None)], "doc_id long, text string, kind string")


def test_ledger_measures_like_plain_python(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in quality_rules.judged_documents(docs).where("doc_id is not null").collect():
        text = TEXTS[row.doc_id] or ""
        words = word.findall(text)
        windows = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {at + k for at in range(len(words) - 4) if windows[tuple(words[at:at + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_policies_and_ablations_read_the_same_ledger(docs):
    entries = quality_rules.ledger(docs)
    kept = entries.where(quality_rules.passes(quality_rules.STRICT)).count()
    assert kept == quality_rules.good_documents(docs).count()
    rows = {(r.policy, r.rule): r for r in quality_rules.ablations(entries).collect()}
    masks = [r.failures for r in entries.collect()]
    assert rows["base", "few_words"].n_failed == sum(m & 1 for m in masks)
    assert rows["base", "few_words"].n_only == sum(m & 3 == 1 for m in masks)


def _luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(_digits(v)) <= 19 and _luhn(_digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(_digits(v)) <= 15),
}


def test_personal_data_matches_the_plain_patterns(docs):
    for row in disclosure.personal_data(docs).where("doc_id is not null").collect():
        text = TEXTS[row.doc_id] or ""
        found = sorted((m.start(), k, m.end(), kind) for k, (kind, (pattern, valid)) in enumerate(PATTERNS.items())
                       if len(text) < 15000 or kind == "card" for m in re.finditer(pattern, text) if valid(m.group()))
        if len(text) < 15000:
            written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found)
            assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest(), row


def test_words_beside_one_address_only_are_taken_out(spark):
    # Made-up sentences: "zorvath" stands only beside one invented address.
    rows = [(k, f"number {'abcdefgh'[k]}{'hgfedcba'[k]}word zorvath wrote from zor@mail.example today") for k in range(8)]
    rows += [(100 + k, f"many people wrote today from number {k} street") for k in range(200)]
    clean = {r.doc_id: r.text for r in disclosure.sanitised(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("zorvath" not in clean[k] and "@" not in clean[k] for k in range(8))
    assert all(clean[100 + k] == rows[8 + k][1] for k in range(200))


def test_a_revealing_word_goes_wherever_it_stands_in_the_document(spark):
    # Made-up texts: "quellborn" stands far from the mentions of an invented address.
    filler = "many people wrote today from some street " * 5
    rows = [(0, f"Quellborn {filler}to qb@mail.example {filler}signed quellborn")]
    rows += [(k, f"{rows[0][1]} {k}") for k in range(1, 5)]
    rows += [(k, f"{filler}to signed mail {k}") for k in range(5, 200)]
    clean = {r.doc_id: r.text for r in disclosure.sanitised(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0].split() == f"[TERM] {filler}to [EMAIL] {filler}signed [TERM]".split()


def test_unrelated_texts_change_nothing_and_one_sighting_proves_nothing(spark):
    # Made-up sentences about an invented address.
    rows = [(k, f"letter {k} by zorvath came from zv@mail.example today") for k in range(5)]
    rows += [(5, "a single bramwick wrote from bw@mail.example today")]
    rows += [(10 + k, f"people came today by number {'abcdefghij'[k % 10] * 4} street {k}") for k in range(60)]
    more = [(1000 + k, f"nothing of it stands here {k}") for k in range(700)]
    few, many = ({r.doc_id: r.text for r in disclosure.sanitised(
        spark.createDataFrame(r, "doc_id long, text string")).collect()} for r in (rows, rows + more))
    assert few[5] == "a single bramwick wrote from [EMAIL] today" and "zorvath" not in few[0]
    assert few == {k: many[k] for k in few}


def test_copies_do_not_hide_a_revealing_word(spark):
    # Made-up sentences about an invented address; the first one has 300 copies.
    rows = [(k, f"letter {k} by zorvath came from zv@mail.example today") for k in range(8)]
    rows += [(1000 + k, rows[0][1]) for k in range(300)]
    rows += [(2000 + k, f"many people came today from number {k} street") for k in range(100)]
    clean = disclosure.sanitised(spark.createDataFrame(rows, "doc_id long, text string"))
    assert clean.where("text like '%zorvath%'").count() == 0


def test_long_texts_are_cleaned_to_their_end(spark):
    # Made-up addresses, more than fit one chunk of spans.
    text = " ".join(f"né{k}@m.example x" for k in range(1000)) + " end"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    row = disclosure.personal_data(docs).where("doc_id = 1").first()
    spans = ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(PATTERNS["email"][0], text))
    assert (row.n_email, row.spans) == (1000, spans)
    assert {r.doc_id: r.text for r in disclosure.sanitised(docs).collect()} == {
        1: re.sub(PATTERNS["email"][0], "[EMAIL]", text), 2: None, 3: ""}


def test_sanitised_keeps_columns_and_finds_what_a_neighbour_hid(docs):
    clean = disclosure.sanitised(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.where("doc_id = 9").first().text == "[PHONE] [IP] end"


def test_license_phrases_and_edited_notices(docs):
    for row in licenses.scanned_licenses(docs).where("doc_id is not null").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (TEXTS[row.doc_id] or "").translate(LOWER))
        places = [k for phrase, _ in licenses.PHRASES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(places, default=None), max(places, default=None))
        if row.doc_id == 12:
            assert (row.base_labels, row.labels) == ("", "apache") and 0.9 < row.score < 1


def test_url_verdicts(spark):
    urls = ["https://a.Example.com/en/1?x", "http://www.example.com/en/", "https://x.net/fr/", "https://x.org/casino/win",
            "https://x.org/casinos", None, "no scheme", "https://x.com", "https://notexample.net/es/1#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged_urls(pages).collect()}
    assert found == {
        0: ("a.example.com", "/en/1", "example.com/en/", "block"),
        1: ("www.example.com", "/en/", "www.example.com/en/", "allow"), 2: ("x.net", "/fr/", "net/fr/", "block"),
        3: ("x.org", "/casino/win", None, "block"), 4: ("x.org", "/casinos", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("x.com", "", None, "allow"), 8: ("notexample.net", "/es/1", "net/es/", "block")}


def test_long_rule_lists_judge_like_trying_every_rule(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ad", "pop", "img", "news", "shop", "x1") for b in range(400)]
    forms = ["||{0}.example^", "^{0}^", "/{0}/*{1}", "{0}-", "@@||{0}.example/{1}^", "*{0}={1}*", "@@^{0}^{1}^"]
    rules = [rng.choice(forms).format(rng.choice(words), rng.choice(words)) for _ in range(10_000)]
    urls = [f"https://{rng.choice(['', 'www.'])}{rng.choice(words)}.example/{rng.choice(words)}{rng.choice('-/=^')}{rng.choice(words)}"
            for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame([(r,) for r in [*rules, None, rules[0]]], "rule string")
    got = {r.page_id: r.verdict for r in url_rules.judged_urls(pages, (), table).collect()}
    exact = {"*": ".*", "^": r"(?:^|$|[^a-z0-9%])"}

    def fits(rule: str, url: str) -> bool:
        host = r"^https://(www\.)?" if rule.startswith("||") else ""
        return bool(re.search(host + "".join(exact.get(c) or re.escape(c) for c in rule.replace("||", "")), url))

    expected = {k: "block" if any(fits(r, u) for r in rules if r[0] != "@") and not any(
        fits(r[2:], u) for r in rules if r[0] == "@") else "allow" for k, u in enumerate(urls[:60])}
    assert {k: got[k] for k in expected} == expected and len(set(got.values())) == 2


def test_notices_are_those_of_a_search_without_seeds():
    rng = random.Random(6)
    search = licenses.NoticeSearch()
    for label, errors, size, pattern in search.notices:
        text = next(t for t, _ in licenses.NOTICES if len(t) == size)
        for _ in range(20):
            letters = list(text)
            for _ in range(rng.randint(0, errors + 1)):
                letters[rng.randrange(len(letters))] = rng.choice("aeiou")
            around = f" some words before {''.join(letters)} and after "
            assert (label in {s[2] for s in search.spans(around)}) >= (pattern.search(around) is not None)


def test_hosts_are_blocked_by_general_words(spark):
    urls = ["https://online-betting.org/", "https://adserver.site.org/x", "https://site.org/gambling", "https://site.org/alphabetting"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id for r in url_rules.judged_urls(pages).collect() if r.verdict == "block"} == {0, 1, 2}


def test_shards_grow_without_moving_other_rows(docs, spark):
    many = spark.range(3000).selectExpr("id as doc_id", "repeat('é', int(id % 7)) as text")
    rows = sharding.sharded_documents(many, [1.0, 1.0, 2.0]).collect()
    slots = collections.defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        data = ("é" * (row.doc_id % 7)).encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert row.grown_shard in (row.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 1300 < len(slots[2]) < 1700
    assert sharding.sharded_documents(docs, [1.0]).count() == docs.count()
