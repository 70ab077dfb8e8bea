"""Operators that score, scan, mix or encode each text, against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import bpe, licenses, mixing, pii, ppm, quality, queries, toxicity
from tillroll.llm.text import word_counts, words_of

from .rows import ODD, by_id, documents, sentences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_are_those_between_ascii_white_space():
    expected = [(t or "").encode().lower().split() for t in ODD]
    words, at = words_of(pa.array(ODD))
    assert words.to_pylist() == [w for ws in expected for w in ws]
    assert np.diff(at).tolist() == word_counts(pa.array(ODD)).tolist() == [len(ws) for ws in expected]


def test_encoding_equals_the_library_and_round_trips(spark):
    texts = [*ODD, "Hello<|endoftext|>World", "ΑΣ Σ don't we'll 'S", "hahahaha" * 9, "internationalization!!! 1234 ½", "İ ŉ ẞ"]
    got = by_id(bpe.encoded(documents(spark, texts), open(VOCABULARY, encoding="utf-8").read()))
    library = Tokenizer.from_file(VOCABULARY)
    for i, e in enumerate(library.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert got[i]["ids"] == e.ids and got[i]["n_tokens"] == len(e.ids)
        assert got[i]["decoded_sha256"] == __import__("hashlib").sha256(library.decode(e.ids, skip_special_tokens=False).encode()).hexdigest()


def labelled(spark, mark: str):
    """Texts of which every third has a marking word and label 1."""
    texts = [sentences(i, 40) + (f" {mark}" if i % 3 == 0 else "") for i in range(900)]
    sample = spark.createDataFrame([(t, int(i % 3 == 0)) for i, t in enumerate(texts)], "text string, label int")
    return sample, [sentences(1000 + i, 40) + (f" {mark}" if i % 2 else "") for i in range(40)]


def test_toxicity_learns_the_marking_word(spark):
    sample, new = labelled(spark, "zounds")
    got = by_id(toxicity.toxicity_scores(documents(spark, new + ODD), toxicity.fit_toxicity(sample)))
    assert all((got[i]["score"] >= 0.3) == bool(i % 2) for i in range(40))
    assert len(got) == 40 + len(ODD) and all(0 <= r["score"] <= 1 for r in got.values())
    unfitted = toxicity.fit_toxicity(sample.limit(0))
    assert by_id(toxicity.toxicity_scores(documents(spark, ["a"]), unfitted))[0]["score"] == 0.5


def test_quality_tells_prose_from_junk(spark):
    good = [sentences(i, 80) for i in range(150)]
    junk = [" ".join(f"{w.upper()}!!" for w in sentences(i, 80).split()) for i in range(150)]
    sample = spark.createDataFrame([(t, 1) for t in good] + [(t, 0) for t in junk], "text string, label int")
    model = quality.fit_quality(sample)
    new = [sentences(900, 70), sentences(901, 70).upper().replace(" ", "!! "), *ODD]
    docs = documents(spark, new)
    got = by_id(quality.quality_scores(docs, model))
    assert got[0]["score"] > 0.7 > 0.3 > got[1]["score"] and len(got) == len(new)
    stayed = quality.accepted(docs, model, 0.5)
    assert stayed.columns == docs.columns and {r["doc_id"] for r in stayed.collect()} == {i for i, r in got.items() if r["score"] >= 0.5}


def test_language_scores_match_plain_counts(spark):
    texts = [*ODD, *[sentences(i, 30, 50) for i in range(20)], "Unseen words"]
    got = by_id(ppm.language_scores(documents(spark, texts), F.col("doc_id") % 4 != 1))
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 4 != 1 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, ws in enumerate(tokens):
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws))
        assert got[i]["score"] < 0
    assert ppm.language_scores(documents(spark, texts).limit(0), F.lit(True)).count() == 0


def test_byte_probabilities_sum_to_one(spark):
    grams, n = ppm.count_grams(pa.array(["abracadabra", "banana", None]))
    contexts = [b"\xff\xff\xff\xff", b"abra", b"bana", b"zzzz", b"zzza", b"\xffban"]
    asked = [int.from_bytes(c + bytes([s])) for c in contexts for s in range(256)]
    rows = [*zip(grams.tolist(), n.tolist()), *[(g, 0) for g in asked]]
    got = {r["gram"]: 10 ** r["log10"] for r in ppm.gram_scores(spark.createDataFrame(rows, "gram long, n long")).collect()}
    for c in contexts:
        assert sum(got[int.from_bytes(c + bytes([s]))] for s in range(256)) == pytest.approx(1, abs=1e-9)
    scored = by_id(ppm.language_scores(documents(spark, ["abracadabra", "banana", None, "banana", "qzxqzx"]), F.col("doc_id") < 3))
    assert scored[3]["score"] > scored[4]["score"]


def test_rare_contexts_count_in_a_large_corpus(spark):
    common = [sentences(i, 3000) for i in range(30)]
    rare = "Zyx Qvu Kjh"
    scored = by_id(ppm.language_scores(documents(spark, [*common, rare, rare, rare[::-1]]), F.col("doc_id") < 31))
    assert scored[31]["score"] > -10 > 3 * -10 > scored[32]["score"]


def test_licence_phrases_and_templates(spark):
    grant = licenses.TEMPLATES["mit-grant"].replace("[the software] ", "")
    texts = [*ODD, "The MIT License. Under the MIT-License!", "Licensed under CC-BY 4.0, cc by", "Gnu general, public LICENSE", grant, grant.replace("hereby", "gladly"), "Copyright (c) 2020 A. Person. All rights reserved."]
    got = by_id(licenses.license_scan(documents(spark, texts)))
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        places = [k for p in licenses.PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        assert (got[i]["n_words"], got[i]["n_base"], got[i]["first_word"], got[i]["last_word"]) == (len(words), len(places), min(places, default=None), max(places, default=None))
    labels = [got[len(ODD) + i]["labels"] for i in range(6)]
    assert labels == ["mit,mit-notice", "cc-by,cc-by-4.0-notice", "gpl", "mit-grant", "", "all-rights-reserved"]


def test_every_template_has_a_word_that_marks_licences():
    for template in licenses.TEMPLATES.values():
        mandatory = re.sub(r"\[[^]]*\]|<[^>]*>", " ", template).split()
        assert {"license", "software", "redistribution", "rights", "cc"} & set(mandatory)


def test_sources_come_near_their_targets(spark):
    rng = np.random.default_rng(1)
    texts = [sentences(i, int(n)) for i, n in enumerate(rng.integers(1, 400, 600))] + ODD
    sources = [["a", "a", "a", "b", "c", None][i % 6] for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts) and sum(r["size"] for r in rows) == sum(len((t or "").encode().split()) for t in texts)
    for s in {*sources}:
        mine = [r for r in rows if r["source"] == s]
        assert sum(r["taken"] for r in mine) == pytest.approx(mine[0]["target"], rel=0.01)
        assert all(r["taken"] == r["copies"] * r["size"] and r["copies"] <= 3 for r in mine)
    assert sorted(map(tuple, mixing.mix(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert mixing.mixed(docs).count() == sum(r["copies"] for r in rows) and mixing.mixed(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_targets_stop_at_three_times_a_source():
    assert mixing.targets({"a": 10, "b": 100, None: 190}) == {"a": 30.0, "b": 180.0, None: 90.0}


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    found = []
    for k, pattern in enumerate(PLAIN.values()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, k == 1 and all(int(p) <= 255 for p in m[0].split(".")), 14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15]
            found += [(m.start(), k, m.end())] if good[k] else []
    return sorted(found)


def test_spans_equal_plain_patterns(spark):
    # Invented addresses and numbers.
    parts = ["a.b@c.example.com", "x@y", "a@b.c_d@e.f", "🙂é", "10.0.0.256", "010.1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111  1111", "+1 (555) 010-9999", "+12-", "+49 30 1234567 89", "1" * 25, "@", "..", "2.3", "word"]
    rng = np.random.default_rng(2)
    texts = [*ODD, *["".join(p + rng.choice(["", " ", "-", "\n"]) for p in rng.choice(parts, 7)) for _ in range(150)]]
    found = by_id(pii.with_spans(documents(spark, texts), pii.SpanModel("0D", {})))
    for i, t in enumerate(texts):
        assert [tuple(s) for s in found[i]["tested"]] == plain_spans(t or ""), t


def test_each_kind_is_counted_by_itself(spark, tmp_path):
    # Invented addresses and numbers.
    texts = ["a@b.example.org, c@d.example.org, e@f.example.org", "10.0.0.1, +1 (555) 010-9999, 10.0.0.2, +49 30 1234567 89", "4111 1111 1111 1111", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = by_id(queries.personal_data(spark, str(tmp_path)))
    assert [[got[i][f"n_{kind}"] for kind in pii.TESTED] for i in range(4)] == [[3, 0, 0, 0], [0, 2, 0, 2], [0, 0, 1, 0], [0, 0, 0, 0]]


def test_very_long_texts_full_of_candidates(spark):
    texts = ["a-1-" * 50_000, " ".join(f"user{i}@example.org" for i in range(16_000)), "key_" + "9a" * 100_000]
    docs = documents(spark, texts)
    found = by_id(pii.with_spans(docs, pii.fit_spans(docs)))
    assert [len(found[i]["tested"]) for i in range(3)] == [0, 16_000, 0]
    at = texts[1].index("user9000@")
    assert (found[1]["tested"][9000]["start"], found[1]["tested"][9000]["end"]) == (at, at + len("user9000@example.org"))


def test_redaction_replaces_spans_only(spark):
    docs = documents(spark, ["mail joe@x.example.org or 10.0.0.1!", None, "plain"])
    out = pii.redacted(docs, pii.fit_spans(docs))
    assert out.columns == docs.columns
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == ["mail [EMAIL] or [IP]!", None, "plain"]


def test_assigned_secrets_are_redacted(spark):
    # Invented secrets and numbers.
    secrets = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    texts = [f'set token = "{s}" here' if i % 2 else f"number {int(s, 16) % 10**25:025d} here" for i, s in enumerate(secrets)]
    docs = documents(spark, texts)
    out = pii.redacted(docs, pii.fit_spans(docs)).orderBy("doc_id").collect()
    assert [r["text"] for r in out] == ['set token = "[KEY]" here' if i % 2 else t for i, t in enumerate(texts)]


def test_trees_judge_what_no_rule_decides(spark):
    # Invented secrets and part numbers.  Only some secrets stand beside a name that gives them away.
    secrets = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(240)]
    texts = [f'token = "{s}" here' if i % 3 else f"part {int(s, 16) % 10**30:030d} here" for i, s in enumerate(secrets)]
    docs = documents(spark, texts)
    model = pii.fit_spans(docs)
    hidden = hashlib.sha1(b"hidden").hexdigest()
    asked = documents(spark, [f'secret: "{hidden}"', f"see Part{'3' * 26} here", f"see {hidden} there"])
    by_trees, by_rule = (by_id(pii.with_spans(asked, m)) for m in (model, pii.SpanModel("0D", {})))
    assert 4 in model.threshold
    assert [len(by_trees[i]["spans"]) for i in range(3)] == [1, 0, 1]
    assert [len(by_rule[i]["spans"]) for i in range(3)] == [1, 1, 0]


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    learned = []

    class Recorded(pii.GBTClassifier):
        def fit(self, rows):
            learned.append({r["features"][1] for r in rows.select("features").distinct().collect()})
            return super().fit(rows)

    monkeypatch.setattr(pii, "GBTClassifier", Recorded)
    # Invented numbers: many alike, and a few of a length that no other has.
    texts = [" ".join(f"{i % 250}.2.{j}.{'300' if j % 2 else '30'}" for j in range(100, 200)) for i in range(300)]
    texts += [f"1.2.3.{'0' * n}9" for n in range(20, 60)]
    docs = documents(spark, texts)
    pii.fit_spans(docs)
    assert set(range(27, 67)) <= set.union(*learned)


def test_trees_split_at_values_that_few_candidates_have(spark):
    alike = "select array(double(id), 0D) as f, 0 as kind_no, 0D as label, 1D as weight from range(30000)"
    rare = "select array(15000.5D + id, 1D), 0, 1D, 5000D from range(1)"
    assert "f[1] <= 0.5D" in pii._fit_margin(spark.sql(f"{alike} union all {rare}"), 30_001)


def test_kinds_too_rare_to_learn_are_redacted(spark):
    # Invented addresses and numbers.
    texts = [*[f"from {i}.2.3.{200 + i} or a{i}@b.example.org" for i in range(100)], "number 219-45-6789, not 000-45-6789", "call 415-555-0134", "see windows-Server-2019-edition"]
    docs = documents(spark, texts)
    out = [r["text"] for r in pii.redacted(docs, pii.fit_spans(docs)).orderBy("doc_id").collect()]
    assert out[100:] == ["number [IDENTITY], not 000-45-6789", "call [LOCAL_PHONE]", texts[-1]]
    few = documents(spark, texts[100:])
    assert [r["text"] for r in pii.redacted(few, pii.fit_spans(few)).orderBy("doc_id").collect()] == out[100:]


def plain(template: str) -> str:
    """A text that matches ``template``: optional words stay, and replaceable ones are a made-up name."""
    return re.sub(r"<\w+:\d+>", "Some Body", template).replace("[", "").replace("]", "")


def test_licences_match_to_their_last_clause(spark):
    short = {k: plain(t) for k, t in licenses.TEMPLATES.items() if k.endswith(("-grant", "-clause"))}
    whole = {**short, **licenses.long_texts()}
    assert len(whole) == 15
    cut = [t.rsplit(" ", 1)[0] for t in whole.values()]
    restricted = short["mit-grant"].replace("the software is provided", "no use on Sundays the software is provided")
    notices = ["All rights reserved.", "Licensed under the GNU General Public License, version 3."]
    got = by_id(licenses.license_scan(documents(spark, [*whole.values(), *cut, restricted, *notices])))
    for i, label in enumerate(whole):
        assert label in got[i]["labels"].split(",") and label not in got[len(whole) + i]["labels"].split(",")
        assert not {*short} & {*got[i]["labels"].split(",")} - {label}
    assert [got[2 * len(whole) + i]["labels"] for i in range(3)] == ["", "all-rights-reserved", "gpl,gpl-3.0-notice"]
