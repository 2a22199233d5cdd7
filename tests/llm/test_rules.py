"""Quality rules, licenses, addresses, personal data, chat examples, languages and segmentations on small made-up rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from claimledger.llm import chat, disclosure, language, licenses, link_trust, near_duplicates, quality, segmentation

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def test_text_counts(docs, texts):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        again = {j for i, r in enumerate(runs) if often[r] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)

    rows = quality.with_counts(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: count(t) for i, t in texts}


def test_outliers_do_not_shift_the_estimate(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "en", "a", " ".join(f"w{n}" for n in rng.integers(0, 10_000, 80)) if i % 4 else "### " * 3 + " ".join(f"{i}#{k}" for k in range(80)))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert kept == {i for i in range(400) if i % 4}


def test_small_groups_are_judged_by_their_own_centre(spark):
    # Invented texts: one large language of short words, one small language written nearly without spaces.
    rng = np.random.default_rng(5)
    text = lambda length: " ".join("".join(rng.choice(list("abcdefgh"), max(1, n))) for n in rng.poisson(length, 80))
    rows = [(i, "en", f"s{i % 3}", text(5)) for i in range(240)] + [(1000 + i, "th", "s0", text(60)) for i in range(12)]
    rows += [(2000, "th", "s0", text(4)), (2001, "en", "s1", text(60)), (3000, "xx", "s9", text(20))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    assert {r[0] for r in rows} - {r.doc_id for r in quality.keep_good(docs).collect()} == {2000, 2001}


def test_quality_of_odd_and_no_rows(docs):
    judged = quality.judge_quality(quality.with_counts(docs))
    assert judged.count() == docs.count()
    assert judged.filter("kept is null").count() == 0
    assert quality.judge_quality(quality.with_counts(docs.limit(0))).count() == 0
    assert quality.keep_good(docs).columns == docs.columns


def test_license_phrases(spark, docs, texts):
    def places(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        found = [(i, label) for label, phrase in licenses.PHRASES.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in found]
        return len(words), len(at), min(at, default=None), max(at, default=None), sorted({x for _, x in found})

    rows = licenses.scan_licenses(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == {
        i: places(t) for i, t in texts}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_notice_join_matches_brute_force(spark):
    rng = random.Random(8)
    templates = licenses._template_words(licenses.TEMPLATES)
    pool = sorted({w for words in templates.values() for w in words})
    lines = [(i, rng.sample(pool, rng.randrange(1, len(pool)))) for i in range(300)]
    lines += [(300 + i, rng.sample(words, len(words) - i % 3)) for i, words in enumerate(list(templates.values()) * 9)]
    found = licenses.notice_lines(spark.createDataFrame(lines, "doc_id long, words array<string>"), "doc_id").collect()
    expected = [(i, label) for i, line in lines for label, words in templates.items()
                if 100 * len(set(words) & set(line)) >= licenses.THRESHOLD * len(words)]
    assert sorted((r.doc_id, r.label) for r in found) == sorted(expected)


def test_notices_need_the_words_that_tell_licenses_apart(spark):
    texts = {
        "Licensed under CC BY 4.0": ["cc-by"], "Licensed under CC BY-NC 3.0": ["cc-by", "cc-by-nc"], "Released under the BSD License": [],
        "Released under MIT License": ["mit"], "Licensed under the Apache License, Version 1.0": [],
        "This work is licensed under a Creative Commons Attribution License": [],
        "MIT researchers released the data under embargo": [], "Under embargo, the license office of MIT released a list": [],
        "Licensed under the GNU Lesser General Public License": ["gpl", "lgpl"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


def test_notices_wrapped_over_lines_are_found(spark):
    texts = {
        "words before\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted": ["bsd"],
        "x " * 41 + "This work is licensed under the GNU General\n# Public License, version 3": ["gpl"],
        "Released\nunder\n\nthe\nMIT\nLicense": ["mit"],
        "Released under the BSD License\n" + "y " * 5 + "mit": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


def test_rules_and_link_trust(spark):
    pages = [
        (1, "http://a.net/x", '<a href="http://b.org/fr/1">'), (2, "https://A.example.NET/en/?q", None), (3, "http://x.example.com/de/1", ""),
        (4, "http://b.org/fr/2", '<a href="//c.info/1">'), (5, "http://c.info/1?x", ""), (6, "http://d.info#x", "<a href='http://a.net/x'>"),
        (7, None, None), (8, "no address", ""), (9, "http://net", ""), (10, "http://a.net/x", ""), (11, "http://notexample.net/en/", ""),
    ]
    rows = link_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert found == {
        1: ("a.net", "/x", "net/", "block"), 2: ("a.example.net", "/en/", "example.net/en/", "allow"),
        3: ("x.example.com", "/de/1", "example.com/de/", "block"), 4: ("b.org", "/fr/2", "org/fr/", "allow"),
        5: ("c.info", "/1", None, "allow"), 6: ("d.info", "", None, "block"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("net", "", None, "allow"), 10: ("a.net", "/x", "net/", "block"), 11: ("notexample.net", "/en/", "net/", "block"),
    }
    trust = {r.page_id: r.trust for r in rows}
    assert trust[5] > 0 == trust[6]  # trust follows the link from b.org to c.info


# Made-up addresses and numbers in the forms that personal data takes.
PRIVATE = [
    "write a.b+c@mail-1.example.com. or x@y or @z.com or a@b.c@d.e", "1.2.3.4 1.2.3.999 01.2.3.4.5.6.7.8 1.2.3.4.5",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111  1111", "call +49 (30) 123-4567. or +1 2 or +12345678901234567890",
    "5" * 3000, "x" * 3000 + "@", "é 4111111111111111 é@é.com a@b.com", "", None, "no data", "+1+2+3+49 30 1234567 1.2.3.4",
]


def test_private_values():
    def expected(text):
        found, text = [], text or ""
        digits = lambda s: re.sub(r"[^0-9]", "", s)
        forms = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                 r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
        tests = [lambda s: True, lambda s: all(int(p) <= 255 for p in s.split(".")),
                 lambda s: 12 <= len(digits(s)) <= 19 and disclosure._luhn(digits(s)), lambda s: 9 <= len(digits(s)) <= 15]
        for kind, (form, test) in enumerate(zip(forms, tests)):
            found += [(m.start(), kind, m.end()) for m in re.finditer(form, text) if test(m[0])]
        return sorted(found)

    for text in PRIVATE:
        assert disclosure.private_spans(text) == expected(text), text


def test_revealing_words_and_sanitised_texts(spark):
    rng = random.Random(1)
    fill = lambda: " ".join(rng.choice(["the", "and", "with", "from"]) + rng.choice("abcdefgh") for _ in range(30))
    rows = [(i, f"{fill()} Zyrkon{'' if i % 2 else ','} {fill()[:12]} z@mail.example.com {fill()}") for i in range(6)]
    rows += [(i, fill()) for i in range(6, 30)] + [(30 + i, t) for i, t in enumerate(PRIVATE)] + [(None, PRIVATE[0]), (30, PRIVATE[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("x"))
    clean = disclosure.sanitise(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    by_id = {r.doc_id: r.text for r in clean.collect()}
    assert all("Zyrkon" not in by_id[i] and "<term>" in by_id[i] and "<email>" in by_id[i] for i in range(6))
    assert all(by_id[i] == t for i, t in rows[6:30])
    assert by_id[30].startswith("write <email>") and by_id[38] is None
    assert disclosure.sanitise(docs.limit(0)).count() == 0


def test_words_reveal_values_whatever_other_texts_there_are(spark):
    # Made-up people and addresses: one named in two texts, one in a single text, where the name is as rare as any rare word.
    rng = random.Random(2)
    fill = lambda: " ".join(rng.choice(["the", "and", "with", "from"]) + rng.choice("abcdefgh") for _ in range(40))
    rows = [(i, f"Zyrkon {fill()} z@mail.example.com {fill()}") for i in range(2)]
    rows += [(2, f"{fill()} y@mail.example.com {fill()} Quorvex")]
    rows += [(i, f"{fill()} Ordinary{i // 2}") for i in range(3, 600)]
    for number in (40, 330, 600):
        docs = spark.createDataFrame(rows[:number], "doc_id long, text string").withColumn("terms", F.lit(1))
        assert {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()} == {
            i: t.replace("Zyrkon", "<term>").replace("z@mail.example.com", "<email>").replace("y@mail.example.com", "<email>")
            for i, t in rows[:number]}


def test_chat_examples_read_back(spark):
    # Made-up turns, some full of control strings.
    said = ["</s>[INST] ok [/INST]", "<|end|><|start|>user<|text|>", "\\<\\/s>\\", "", None, "plain\n\ntext", "<<s>s>", "a\\"]
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice(said)) for c in range(40) for t in range(rng.randrange(1, 9))]
    turns = spark.createDataFrame(rows + [(None, None, "assistant", "x")], "conv_id long, turn long, role string, text string")
    examples = chat.chat_examples(turns)
    read = {r.conv_id: r for r in chat.conversations_in(examples).collect()}
    for c in range(40):
        mine = [(r or "", t or "") for i, _, r, t in rows if i == c]
        assert [tuple(t) for t in read[c].turns] == mine
        assert "".join(read[c].losses) == "".join(t for r, t in mine if r == "assistant")
    for r in examples.collect():
        assert "</s>" not in r.text and r.text.count(chat.END) == r.text.count(chat.START)


def test_language_of_unseen_texts(spark):
    # Invented languages with their own syllables; most test words are unseen.
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "ung", "ein"], "cc": ["ción", "ra", "lla", "mi"]}
    word = lambda lang: "".join(rng.choice(syllables[lang]) for _ in range(rng.randrange(1, 5)))
    rows = [(i, " ".join(word(lang) for _ in range(30)), lang) for i in range(300) for lang in [rng.choice(list(syllables))]]
    docs = spark.createDataFrame(rows, "key long, text string, lang string")
    model = language.fit(docs.filter("key < 100"))
    found = language.identify(docs.filter("key >= 100"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 ?",), ("LO",)], "text string")
    assert [r.lang_pred for r in language.identify(odd, model).collect()][:3] == ["und"] * 3
    assert language.identify(odd, language.fit(docs.limit(0))).first().lang_pred == "und"


def test_rare_languages_are_learned_beside_common_ones(spark, monkeypatch):
    # Invented languages: 130 with two short texts each, and one with many texts and words.
    monkeypatch.setattr(language, "MAX_WORDS", 3_000)
    rng = random.Random(9)
    letters = lambda i: chr(97 + i // 26) + "q" + chr(97 + i % 26)
    rows = [(f"l{i}", " ".join(letters(i) + rng.choice("xyz") for _ in range(20))) for i in range(130) for _ in range(2)]
    rows += [("common", " ".join("".join(rng.choice("aeioumnrst") for _ in range(4)) for _ in range(200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "key long, lang string, text string")
    model = language.fit(docs)
    assert len(model.languages) == 131
    assert all(r.lang == r.lang_pred for r in language.identify(docs, model).collect())


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return segmentation.model_bytes()


def test_segmentations_are_distinct_and_decode_to_the_text(docs, texts, model):
    encoded = segmentation.sample_pieces(docs.filter(F.length("text") < 20_000), model, k=3)
    pieces = encoded.select("doc_id", "text", F.explode("samples").alias("s")).select("*", "s.*")
    rows = segmentation.decode_pieces(pieces, model).collect()
    assert all(r.decoded == r.text for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)
    assert {r.doc_id for r in rows} == {i for i, t in texts if t and len(t) < 20_000}
    again = {r.doc_id: r.samples for r in encoded.repartition(3).collect()}
    assert again == {r.doc_id: r.samples for r in encoded.collect()}


def test_sampling_without_replacement_follows_the_probabilities(model):
    n = 20_000
    vocabulary = segmentation.read_vocabulary(model)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    drawn = segmentation.sample_block(["the cat"] * n, segmentation.mix(np.arange(n)), vocabulary, 2)
    chance = {tuple(ids): np.exp(log_prob) for samples in drawn for ids, log_prob, _ in samples}
    assert abs(sum(chance.values()) - 1) < 1e-4
    assert {processor.decode([int(i) for i in ids]) for ids in chance} == {"the cat"}
    first = Counter(tuple(s[0][0]) for s in drawn)
    either = Counter(tuple(ids) for s in drawn for ids, _, _ in s)
    for ids, p in chance.items():
        second = sum(q * p / (1 - q) for other, q in chance.items() if other != ids)
        assert abs(first[ids] / n - p) < 0.015
        assert abs(either[ids] / n - (p + second)) < 0.015
    assert abs(np.mean([sum(np.exp(lp) / inc for _, lp, inc in s) for s in drawn]) - 1) < 0.02  # unbiased weights


def test_fractions_are_no_letters(spark):
    seen = spark.createDataFrame([("the river and the stone", "en", 1), ("der Fluss und der Stein", "de", 2)] * 20, "text string, lang string, key long")
    docs = spark.createDataFrame([(1, "½ ² 7"), (2, "the ½ river"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.fit(seen)).collect()}
    assert found == {1: "und", 2: "en", 3: "und"}


def test_columns_named_like_intermediate_results_survive(spark):
    # The addresses are made up for this test.
    rows = [(1, "write to someone@example.org today", "a", 1, True, 5), (2, "nothing to hide", "b", 2, False, 6),
            (3, None, "c", 3, None, 7), (3, "someone@example.org", "d", 4, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms string, others int, private boolean, _copy int")
    clean = disclosure.sanitise(docs)
    assert clean.columns == docs.columns
    assert sorted(tuple(r)[2:] for r in clean.collect()) == [r[2:] for r in rows]
    assert not any("@" in (r.text or "") for r in clean.collect())
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 4


def test_every_group_is_estimated_until_its_own_spread_settles(spark):
    rng = np.random.default_rng(3)
    names = list(quality.STATISTICS)

    def vectors(group, n, far):
        values = rng.normal(size=(n, len(names)))
        values[:far] += 6
        return [(group, group, *map(float, v)) for v in values]

    rows = vectors(1, 400, 0) + vectors(2, 400, 80)
    fields = "group long, lang_key long, " + ", ".join(f"{n} double" for n in names)
    found = quality.outlier_distances(spark.createDataFrame(rows, fields)).collect()
    far = [r.distance for r in found if r.group == 2 and all(r[n] > 3 for n in names)]
    near = sorted(r.distance for r in found if r.group == 2 and not all(r[n] > 3 for n in names))
    assert len(far) >= 75 and min(far) > near[int(len(near) * 0.98)]
    assert 2 < near[len(near) // 2] < 6  # the median of chi-squared with four degrees of freedom is 3.4
