"""Operators on documents, against brute force on small rows made up for the tests."""

import difflib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factloom.llm.components import connected_components
from factloom.llm.exact_dedup import exact_duplicates
from factloom.llm.language import fit_languages, identify_languages
from factloom.llm.near_dedup import aligned_similarity, near_duplicates, order_sketches, shingle_hashes
from factloom.llm.packing import best_fit_plan, pack_documents
from factloom.llm.pii import email_spans, fixed_spans, personal_data, without_spans
from factloom.llm.token_files import token_counts
from factloom.llm.tokens import WordEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, salt string, rank string, bucket string"
ODD = [(1, None), (2, ""), (3, "a b"), (4, "a b"), (4, "a b"), (5, "x" * 300_000), (6, "a  b"), (None, "a b")]


def table(spark, rows):
    return spark.createDataFrame([(*row, "s", "r", "b") for row in rows], SCHEMA)


def test_exact_duplicates_keep_the_largest_id(spark):
    found = {row["doc_id"]: (row["keep_id"], row["group_size"], row["kept"]) for row in exact_duplicates(table(spark, ODD)).collect()}
    assert found == {1: (2, 2, False), 2: (2, 2, True), 3: (4, 4, False), 4: (4, 4, True), None: (4, 4, False), 5: (5, 1, True), 6: (6, 1, True)}


def test_texts_that_share_a_digest_are_never_merged(spark):
    with pytest.raises(Exception, match="two different texts share a digest"):
        exact_duplicates(table(spark, [(1, "ab"), (2, "cd")]), digest=lambda text: F.length(text).cast("string")).collect()


def test_exact_duplicates_run_without_python(spark):
    plan = exact_duplicates(table(spark, ODD))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_alignment_equals_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(300):
        left = [rng.randrange(12) for _ in range(rng.randrange(1, 40))]
        right = [x for x in left if rng.random() > 0.1] + [rng.randrange(12) for _ in range(rng.randrange(3))]
        lengths = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                lengths[i + 1, j + 1] = lengths[i, j] + 1 if x == y else max(lengths[i, j + 1], lengths[i + 1, j])
        exact = lengths[-1, -1] / (len(left) + len(right) - lengths[-1, -1])
        assert aligned_similarity(np.array(left), np.array(right), 0.6) == pytest.approx(exact if exact >= 0.6 else 0)


def test_near_duplicates_join_edited_copies_only(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for group in range(30):
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        for copy in range(4):
            edited = list(words)
            for _ in range(copy):
                edited[rng.randrange(200)] = "changed"
            rows.append((4 * group + copy, " ".join(edited)))
            expected[4 * group + copy] = 4 * group
    rows += [(900, None), (901, ""), (902, "?!"), (903, "one word"), (904, "One, word")]
    expected |= {900: 900, 901: 900, 902: 902, 903: 903, 904: 903}
    found = near_duplicates(table(spark, rows)).collect()
    assert {row["doc_id"]: row["class_id"] for row in found} == expected
    assert sum(row["kept"] for row in found) == len(set(expected.values()))
    assert difflib.SequenceMatcher(None, rows[0][1].split(), rows[3][1].split()).ratio() < 1
    assert len(shingle_hashes("a b c d e f")) == 2


def test_near_duplicates_without_their_original(spark):
    # Made-up copies of an absent text, edited so much that few of them are near duplicates of each other.
    rng = random.Random(8)
    words = [f"w{rng.randrange(5000)}" for _ in range(200)]
    texts = []
    for copy in range(150):
        edited = list(words)
        for place in rng.sample(range(200), 3):
            edited[place] = f"changed{copy}"
        texts.append(" ".join(edited))
    shingles = [shingle_hashes(text) for text in texts]
    sketches = [set(order_sketches(x).tolist()) for x in shingles]
    links = [(i, j) for j in range(150) for i in range(j) if sketches[i] & sketches[j] and aligned_similarity(shingles[i], shingles[j])]
    expected = list(range(150))
    for i, j in links:
        low, high = sorted((expected[i], expected[j]))
        expected = [low if c == high else c for c in expected]
    assert [row["class_id"] for row in near_duplicates(table(spark, list(enumerate(texts)))).orderBy("doc_id").collect()] == expected
    assert 1 < len(set(expected)) < 150


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 101)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_packing_is_gapless_and_keeps_every_token(spark):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(n, "word " * (n * 7 % 60)) for n in range(300)] + [(300, None), (301, "long text. " * 90)]
    packed = pack_documents(table(spark, rows), path, size=64).toPandas()
    for doc_id, text in rows[::37] + rows[-2:]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = packed[packed["doc_id"] == doc_id].sort_values("piece")
        assert pieces["length"].sum() == len(ids)
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(np.array(ids[i : i + 64], "<u4").tobytes()) for i in range(0, len(ids), 64)]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= 1.02 * packed["length"].sum() / 64 + 1
    assert pack_documents(table(spark, rows[:0]), path).count() == 0


def test_plan_places_every_piece_once():
    plan = best_fit_plan({7: 5, 5: 9, 3: 4, 1: 2}, 10)
    assert plan["sequence_id"].max() + 1 == 10
    assert best_fit_plan({}, 10).empty


def test_word_encoder_equals_the_tokenizer():
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), WordEncoder(path, cache_chars=50)
    for text in ["Ein Wört, naïve. ÉTÉ", "don't 12 34.5", "a b\u0085c\x1cd", "<|endoftext|> x", "ΑΣ İ é\n ́", "", "..,,", "ß. ªº µ"] * 2:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_word_encoder_equals_the_tokenizer_on_mixed_texts():
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), WordEncoder(path, cache_chars=500)
    plain = WordEncoder(path, plain_text=True)
    rng = random.Random(8)
    pieces = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|endo", "ftext|>", "İ", "ẞ", "é", "E\u0301", "½", "漢字", "'s", "'S", ".", ",", "-", "9", "\t", "\n", " ", " ", " ", "Wort", "naïve", "ÀB", "a", "\u200d"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
        assert 49407 not in np.frombuffer(plain.encode(text), "<u4")


def test_fixed_kinds_equal_their_patterns():
    # Random made-up digits and addresses.
    rng = random.Random(9)
    address = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    number = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    texts = ["0" * 5000 + ".1.1.1", "1" * 5000 + ".1.1.1", "256.1.1.1 0255.0.00.1"]
    texts += ["".join(rng.choices(["1", "25", "0", ".", "..", "@", "a", "b-", "%", " ", "256", "é"], k=rng.randrange(1, 30))) for _ in range(4000)]
    for text in texts:
        found = fixed_spans(text)
        assert found["email"] == [m.span() for m in address.finditer(text)], text
        small = [m.span() for m in number.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        assert found["ip"] == small, text


def test_token_counts_across_blocks(spark, tmp_path):
    lengths = [3, 0, 25, 1, 9, 40]
    ids = [i for n in lengths for i in [*([5] * n), 9]] + [5, 5]
    (tmp_path / "a.bin").write_bytes(np.array(ids, "<u2").tobytes() + b"\1")
    (tmp_path / "b.bin").write_bytes(b"")
    files = spark.createDataFrame([(str(tmp_path / name), (tmp_path / name).stat().st_size) for name in ("a.bin", "b.bin", "a.bin")], "path string, bytes long")
    found = token_counts(files, 9, block_tokens=8).orderBy("document").collect()
    assert [row["tokens"] for row in found] == [*lengths, 2]
    assert [row["document"] for row in found] == list(range(7))


def test_fixed_patterns():
    # Made-up addresses and numbers.
    text = "a.b@x.example c@d @e.f 10.0.0.1 300.1.1.1 4111 1111 1111 1111 4111111111111112 +1 (555) 010-9999, +12"
    found = {kind: [text[a:b] for a, b in spans] for kind, spans in fixed_spans(text).items()}
    assert found == {"email": ["a.b@x.example"], "ip": ["10.0.0.1"], "card": [], "phone": ["+1 (555) 010-9999"]}
    assert [x[a:b] for x in ["a@b.c.@d.e", "a" * 200 + "@b.c"] for a, b in email_spans(x)] == ["a@b.c", ".@d.e", "a" * 200 + "@b.c"]


def test_contexts_reveal_unseen_identifiers(spark):
    # Made-up contacts: "reach-me:" always introduces one, "the" hardly ever.
    rows = [(n, f"see the text the end reach-me: user{n}@mail.example thanks") for n in range(20)] + [(50, "reach-me: @hidden_77 and the @other_12"), (51, None)]
    found = {row["doc_id"]: row["spans"] for row in personal_data(table(spark, rows)).collect()}
    assert found[50] == "context:10:20"
    assert found[51] == ""
    assert without_spans(rows[20][1], found[50]) == "reach-me: [context] and the @other_12"


def test_language_of_held_out_texts(spark):
    # Invented sentences in two languages.
    words = {"en": "the of and that with this from have which their".split(), "de": "der die und nicht mit eine für auch über nach".split()}
    rng = random.Random(2)
    rows = [(n, " ".join(rng.choices(words[lang], k=30)), lang) for n in range(400) for lang in [("en", "de")[n % 2]]]
    docs = spark.createDataFrame([*rows, (500, None, "en"), (501, "12 !", None)], "doc_id long, text string, lang string")
    found = {row["doc_id"]: row for row in identify_languages(docs, fit_languages(docs)).collect()}
    assert np.mean([found[n]["lang_pred"] == lang for n, _, lang in rows if zlib.crc32(str(n).encode()) % 3 == 1]) > 0.98
    assert found[500]["lang_pred"] == found[501]["lang_pred"] == "und"
    assert identify_languages(docs, None).where("lang_pred != 'und'").isEmpty()
