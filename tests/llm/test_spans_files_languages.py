import io
import os
import random
import re
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeflow.llm import language, personal_data, token_files

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, kind, m.end()))
    return [(k, a, b) for a, _, k, b in sorted(found)]


# All personal data below is made up.
def test_personal_data_matches_plain_patterns_and_checksums(spark):
    rng = random.Random(8)
    texts = ["é a@b.c%d@e.f.g 1.2.3.4.5.6.7.8 999.1.1.1 4111 1111-1111 1111 +49 (30) 123456-78", None, "", "a" * 50000 + "@x",
             "7" * 40000, "1." * 20000, "+1" * 3000, "x@y" + ".z" * 9000]
    texts += ["".join(rng.choices(["1", "25", "4111111111111111", ".", ".", "@", "ab", "-", " ", "+3", "é", "(", "\n"], k=40)) for _ in range(250)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = {r.doc_id: r.personal_data for r in personal_data.with_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in rows[i] if s.kind in BASE] == plain_spans(text), text


def test_checksums_and_context_decide_on_accounts_and_numbers(spark):
    texts = ["DE89370400440532013000", "IBAN GB82 WEST 1234 5698 7654 32.", "DE88370400440532013000", "SSN: 078-05-1120", "part 078-05-1120"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, personal_data int")
    found = {r.text: [(s.kind, r.text[s.start:s.end], round(s.score, 1)) for s in r.personal_data] for r in personal_data.with_personal_data(docs).collect()}
    accounts = [[s for s in found[t] if s[0] in ("iban", "social")] for t in texts]
    assert accounts == [[("iban", texts[0], 0.7)], [("iban", "GB82 WEST 1234 5698 7654 32", 1.0)], [], [("social", "078-05-1120", 0.6)], []]


def test_accounts_end_where_their_country_says(spark):
    accounts = ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "BE68539007547034"]
    text = ("{} BIC: X, {} EUR {} {} 2024 {} 12; RF19 5390 0754 7034 {}").format(*accounts, accounts[0])
    docs = spark.createDataFrame([(text,)], "text string")
    found = personal_data.with_personal_data(docs).first().personal_data
    assert [text[s.start:s.end] for s in found if s.kind == "iban"] == [*accounts, accounts[0]]


def test_token_files_give_single_documents_back(tmp_path):
    documents = [np.arange(n, dtype="<u4").tobytes() for n in (3, 0, 70000)]
    out = io.BytesIO()
    token_files.write_frames(out, [5, None, 7], documents)
    data = out.getvalue()
    file = token_files.TokenFile(io.BytesIO(data), len(data))
    assert [file.tokens(i).tobytes() for i in (2, 0, 1)] == [documents[2], documents[0], documents[1]]
    assert file.doc_ids.tolist() == [5, -2**63, 7] and file.starts.tolist()[:3] == [0, 3, 3]
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert whole.startswith(b"".join(documents))
    damaged = bytearray(data)
    damaged[file.offsets[2] + 40] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_files.TokenFile(io.BytesIO(bytes(damaged)), len(data)).tokens(2)


def test_token_round_trip_in_document_order(spark):
    texts = ["Hello, WORLD it's", None, "", "x  y\n<|endoftext|> z", "É é\x1cq\tr", "word " * 9000] * 2
    rows = [(20 - i if i != 4 else None, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = sorted((tuple(r) for r in token_files.round_trip(docs).collect()), key=lambda r: r[1])
    assert got == expected
    assert token_files.round_trip(docs.limit(0)).count() == 0


def test_languages_of_unseen_documents(spark):
    rng = random.Random(9)
    words = {"aa": ["kalo", "mika", "tolo", "pika"], "bb": ["strunz", "grumpf", "schnitz", "brack"]}
    rows = [(i, " ".join(rng.choices(words[k], k=30)), k, 0) for i, k in enumerate(["aa", "bb"] * 60)]
    rows += [(900, "kalomika piko tola", None, 0), (901, "Strumpf schnack", None, 0), (902, None, "aa", 0), (903, "12 !", "aa", 0), (904, "", None, 0),
             (905, "漢字かな交じり文", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language int")
    found = {r.doc_id: r.language for r in language.identified(docs, F.col("doc_id") < 100).collect()}
    assert all(found[i].lang == r[2] and found[i].score > 0.9 for i, r in enumerate(rows[:120]))
    assert (found[900].lang, found[901].lang) == ("aa", "bb") and not found[905].accepted
    assert all(found[i].lang == "und" and found[i].score == 0 for i in (902, 903, 904))
    none = language.identified(docs, F.lit(False)).collect()
    assert {r.language.lang for r in none} == {"und"}


def test_model_shares_add_up_to_one():
    words = ["abc", "abd", "bad", "cab", "a"]
    model = language.Model.fit(words, np.array([3, 1, 2, 5, 4]))
    grams, contexts, _ = language._sequences([f"ab{c}" for c in "abcdx"])
    endings = np.arange(2, 20, 4)
    total = model.probabilities([g[endings] for g in grams], [c[endings] for c in contexts]).sum()
    space = language._sequences(["ab"])
    total += model.probabilities([g[2:] for g in space[0]], [c[2:] for c in space[1]]).sum()
    assert abs(total - 1) < 1e-9
