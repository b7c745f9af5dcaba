"""Languages, toxicity, benchmark passages and personal data."""

import base64
import hashlib
import random
import re
import string
import time
import zlib

import pyarrow as pa
import pytest

from scorewright.llm import decontamination, language, personal_data, queries, toxicity
from tests.conftest import DATA_ROOT, ODD_DIR, SMALL_DIR


def test_held_out_languages(spark):
    documents = {r.doc_id: r for r in spark.read.parquet(f"{DATA_ROOT}/sf0.01/documents.parquet").collect()}
    rows = queries.document_languages(spark, f"{DATA_ROOT}/sf0.01").collect()
    assert len(rows) == len(documents)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [documents[r.doc_id].lang == r.lang_pred for r in rows if r.held_out and documents[r.doc_id].lang]
    assert sum(held) >= 0.97 * len(held)


def test_texts_unlike_every_language_are_rejected(spark, odd_documents):
    model = language.fit(spark.read.parquet(f"{SMALL_DIR}/documents.parquet"))
    texts = ["", None, "123 !? 😀", "это совсем другой язык, которого никто не размечал", "The and of that with thing here."]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language.identify(rows, model).collect()}
    assert [got[i].rejected for i in range(5)] == [True, True, True, True, False]
    assert [got[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and got[4].lang_pred == "en"
    assert language.identify(odd_documents, model).count() == odd_documents.count()
    unlabelled = language.fit(rows.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r.lang_pred for r in language.identify(rows, unlabelled).collect()} == {"und"}


def test_texts_without_letters_have_no_language(spark):
    model = language.fit(spark.read.parquet(f"{SMALL_DIR}/documents.parquet"))
    texts = ["1234567890 " * 30 + "€", "12 " * 30 + "– 😀 № 5", "1 " * 50 + "€ and the other", "1 " * 50 + "é"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.lang_pred == "und", r.score == 0) for r in language.identify(rows, model).orderBy("doc_id").collect()]
    assert got == [(True, True)] * 2 + [(False, False)] * 2


def test_gibberish_of_any_length_is_rejected(spark):
    # Made-up gibberish; some of it has a label, as junk in a corpus may have.
    rng = random.Random(4)

    def letters(n):
        return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randrange(2, 10))) for _ in range(n))

    documents = spark.read.parquet(f"{DATA_ROOT}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    junk = [(10_000_000 + i, letters(300), lang) for i, lang in enumerate(["en", "en", "de", "fr", "es"])]
    model = language.fit(documents.union(spark.createDataFrame(junk, documents.schema)))
    texts = [letters(n) for n in (20, 50, 300, 1000, 3000)] + [base64.b64encode(rng.randbytes(n)).decode() for n in (300, 2250, 15_000)]
    clean = ["The and of that with thing here.", "This is the other one.", "Que la casa es de los otros."]
    rows = spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string")
    got = [r.rejected for r in language.identify(rows, model).orderBy("doc_id").collect()]
    assert got == [True] * len(texts) + [False] * len(clean)
    labelled = language.identify(documents.where("length(text) > 20 and lang is not null"), model)
    assert labelled.where("rejected").count() <= 0.01 * labelled.count()


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng, terms = random.Random(3), ["abcab", "abc", "bbaac", "caabba", "cc"]
    automaton = toxicity.LexiconAutomaton(terms, harmless=["abcaa"])
    for _ in range(3000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(8)))
        edits = [d for t in terms if (d := edit_distance(word, t)) <= (1 if len(t) >= 5 else 0)]
        assert automaton.edits(word) == (min(edits, default=-1) if word != "abcaa" else -1), word


def test_held_out_toxicity(spark):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{DATA_ROOT}/sf0.1/labels.parquet").collect()}
    rows = queries.document_toxicity(spark, f"{DATA_ROOT}/sf0.1").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(p == t for p, t in held) >= 0.97 * len(held)
    assert sum(p for p, t in held if t) >= 0.85 * sum(t for _, t in held)


def test_quoted_and_misspelled_terms(spark):
    # Made-up insults: used ones are labelled toxic, quoted ones are not.
    rng, rows = random.Random(5), []
    for i in range(400):
        words = [f"word{rng.randrange(400)}" for _ in range(20)]
        if i % 4 == 0:
            words[9] = "blockhead"
        if i % 4 == 1:
            words[8:11] = ['"you', "blockhead", 'there"']
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = ["such a blockhead indeed", "such a blockhaed blokhead indeed", 'they said "such a blockhead" and left', "nothing here", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = [r.score for r in toxicity.score(docs, model).orderBy("doc_id").collect()]
    assert min(score[:2]) > 0.5 > max(score[2:])


def test_quotations_of_any_length():
    # Made-up sentences; "blockhead" is the only term.
    automaton, many = toxicity.LexiconAutomaton(["blockhead"]), "one two three four five six " * 6
    used = [f'"{many}end" you blockhead', f'he said "{many}." Blockhead!', 'a 5" pipe, you blockhead, and more', f'"stray {many} blockhead',
            f"« {many} » blockhead", f'"a" {many} blockhead "b"']
    quoted = [f'"{many} blockhead {many}"', f'he said: „{many} blockhead“ and left', f"« {many} blockhead {many} »", f"»{many} blockhead«",
              f'"{many} “inner” blockhead {many}"', f'"{many}\n\n"blockhead {many}"', f'"{many}\n\n"{many}" and "blockhead"', f'„{many} blockhead"']
    features = toxicity.hit_features(pa.array([None, *used, "", *quoted]), automaton, {})
    hits = (features[:, [0, 2]] > 0).tolist()
    assert hits == [[False, False]] + [[True, False]] * len(used) + [[False, False]] + [[False, True]] * len(quoted)


def contained(documents, items, width=5, threshold=0.8):
    words = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    grams = lambda w, n: {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
    found = set()
    for i, item in items:
        n = min(len(words(item)), width)
        wanted = grams(words(item), n)
        for d, t in documents:
            common = wanted & grams(words(t), n)
            if None not in (i, d) and common and len(common) >= threshold * len(wanted):
                found.add((d, i, len(common), len(wanted)))
    return sorted(found)


@pytest.mark.parametrize("limit", [500_000, 0])
def test_benchmark_passages(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", limit)
    documents, items = (list(map(tuple, spark.read.parquet(f"{SMALL_DIR}/{t}.parquet").select(k, "text").collect()))
                        for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    whole = dict(items)[items[0][0]].split()
    documents += [(9001, " ".join(["x y z"] * 50 + whole[:-2])), (9002, " ".join(whole[:len(whole) // 2])), (9003, None), (None, " ".join(whole)), (9004, " ".join(whole).upper()),
                  (9005, "It is TOO short."), (9006, "too, too long"), (9007, "too"), (9008, "")]
    items += [(901, "too short"), (902, None), (903, "")]
    docs = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, item_id long")
    got = decontamination.find_contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    want = contained(documents, items)
    assert sorted(tuple(r[:4]) for r in got.collect()) == want and {9004, 9005} <= {w[0] for w in want}
    assert decontamination.find_contained_items(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    """The fixed forms by their plain patterns."""
    def valid(kind, found):
        digits = re.sub(r"\D", "", found)
        if kind == 1:
            return all(int(p) <= 255 for p in found.split("."))
        if kind == 2:
            total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits))))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    return [(k, *m.span()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if valid(k, m[0])]


def test_fixed_forms_equal_plain_patterns():
    rng = random.Random(9)
    for _ in range(20_000):
        text = "".join(rng.choice(["a", "b.c", "@", ".", "-", " ", "+1", "4", "25", "255", "4111111111111111", "x@y.z", "(", "_", "é"]) for _ in range(rng.randrange(14)))
        assert personal_data.fixed_spans(text) == plain_spans(text), text
    assert personal_data.fixed_spans("a" * 300_000 + "@") == []


def test_personal_data_table(spark):
    for folder in (SMALL_DIR, ODD_DIR):
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        for r in queries.documents_personal_data(spark, folder).collect():
            spans = plain_spans(texts[r.doc_id])
            listed = [f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in spans]
            assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == i for k, *_ in spans) for i in range(4))
            assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
            assert set(listed) <= set(r.spans.split(","))
            keys = re.findall(r"\btoken = \"(\w+)\"", texts[r.doc_id], re.I)  # the table's planted secrets
            shown = {texts[r.doc_id][int(a):int(b)] for _, a, b in (s.split(":") for s in r.secret_spans.split(",") if s)}
            assert set(keys) <= shown


def test_contexts_are_learned_until_nothing_is_new(spark):
    # Made-up identifiers: each context is trusted only once the one before it has been.
    rows = [(0, f"known{i}", "start") for i in range(3)] + [(None, f"new0-{i}", "start") for i in range(2)]
    for n in range(1, 7):
        rows += [(None, v, f"step {n}") for v in ("known0", f"new{n - 1}-0", f"new{n - 1}-1", f"new{n}-0", f"new{n}-1")]
    trusted = personal_data.trusted_contexts(spark.createDataFrame(rows, "kind int, value string, context string"))
    assert sorted(r.context for r in trusted.collect()) == ["start"] + [f"step {n}" for n in range(1, 7)]


def test_recall_of_identifiers_in_unseen_forms(spark):
    # Made-up log lines: keys, numbers and addresses whose form no fixed pattern knows, always introduced the same way.
    rng = random.Random(6)
    key = lambda n: "".join(rng.choices("abcdef0123456789", k=n))
    word = lambda: "".join(rng.choices(string.ascii_lowercase, k=6))
    rows, hidden = [], {}
    for i in range(400):
        form, odd = i % 4, i % 5 == 0
        value = [key(9) + "-7c" if odd else key(40) + "f7a1", f"10-{i}-3-77" if odd else f"10.{i % 256}.3.77",
                 f"0049 {i}" if odd else f"+49 30 {1000000 + i}", f"u{i}(at)mail.example.org" if odd else f"u{i}@mail.example.org"][form]
        value = value.replace(" ", "") if odd else value
        text = f"{word()} {word()} {['api key', 'host address', 'call me', 'write to'][form]} {value} {word()} {word()}"
        rows.append((i, text))
        if odd and form != 2:
            hidden[i] = (text.index(value), text.index(value) + len(value))
    rows += [(1000 + i, f"{word()} {word()} chapter {i} {word()} page {i * 37}") for i in range(200)]
    found = {r.doc_id: {(s.start, s.end) for s in r.added} for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    recall = sum(span in found[i] for i, span in hidden.items()) / len(hidden)
    assert recall >= 0.95
    assert not any(found[i] for i in found if i >= 1000)


def test_long_texts_without_blanks_are_cheap():
    # Made-up runs of a million characters; each took minutes with searches that start anew at every character.
    automaton = toxicity.LexiconAutomaton(["blockhead"])
    began = time.process_time()
    for text in ("a" * 1_000_000, "語" * 1_000_000, "a@b.c" * 200_000, "1.2.3.4," * 120_000, "(at)" * 250_000):
        personal_data.occurrences(text)
    toxicity.hit_features(pa.array(["a" + "=" * 1_000_000 + "a", "=" * 1_000_000, "_a" * 500_000]), automaton, {})
    assert time.process_time() - began < 30


def test_words_in_patterns_whatever_their_length():
    around = personal_data.Surroundings("One " + "x" * 500 + " " * 400 + "Two 12345" + " " * 300 + "End")
    start = around.text.index("12345")
    assert around.patterns(start, start + 5) == ["x" * 80 + " two _", "two _", "_ end"]


def test_contexts_find_unusual_spellings(spark):
    # Made-up contact lines; the last two addresses don't have the usual form.
    texts = [f"note {i}: please write to ann{i}@mail{i}.example.org today" for i in range(6)]
    texts += ["please write to bob(at)example.org today", "ring twice for bob(at)example.org", None, ""]
    docs = spark.createDataFrame([(i if i < 8 else None, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: [tuple(s) for s in r.added] for r in personal_data.find_personal_data(docs).collect()}
    assert got[6] == [(0, 16, 34)] and not any(v for k, v in got.items() if k != 6)
    clean = {r.doc_id: r for r in personal_data.redact(docs).collect() if r.doc_id is not None}
    assert clean[6].text == "please write to [EMAIL] today" and clean[6].n_chars == 29
    assert clean[0].text == "note 0: please write to [EMAIL] today"
