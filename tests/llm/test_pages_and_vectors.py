"""Pages, archives, vectors and subwords, against brute force and round trips on rows made up for the tests."""

import hashlib
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from factloom.llm import nearest
from factloom.llm.nearest import hilbert_keys, nearest_neighbours
from factloom.llm.pages import extract_main_text, main_text
from factloom.llm.subwords import BYTES_SCORE, MODEL, SPACE, decode_pieces, document_pieces, encode_texts, piece_table
from factloom.llm.tokens import tokenizer_file
from factloom.llm.warc import archive_round_trip

PAGE = "page_id long, url string, html string, key string, host string"


def test_hilbert_neighbours_differ_in_one_cell():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    ordered = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)).round(1)
    vectors[50:90] = vectors[50]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [1.0, None]), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), neighbours=7, block_rows=32).toPandas()
    for query in range(0, 300, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        assert found[found["query_id"] == query].sort_values("rank")["vec_id"].tolist() == np.lexsort((np.arange(300), -scores))[:7].tolist()
    assert set(found["query_id"]) == set(range(0, 300, 20))


def test_neighbours_are_searched_for_in_bounded_chunks(spark, monkeypatch):
    search = nearest._search

    def bounded(neighbours):
        inner = search(neighbours)

        def run(queries, block):
            assert len(queries) < 100
            return inner(queries, block)

        return run

    vectors = np.random.default_rng(5).normal(size=(300, 8))
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(nearest, "_search", bounded)
    found = nearest_neighbours(table, table, neighbours=3, block_rows=16, query_rows=40).toPandas()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert found.sort_values(["query_id", "rank"])["vec_id"].tolist() == np.argsort(-scores, axis=1)[:, :3].ravel().tolist()


def test_main_text_leaves_out_templates(spark):
    shared = "<div><p>Welcome to our site</p></div>"
    plain = [(n, "http://a.example/x", f"<body>{shared}<div>Story {n} &amp; more<br>here</div></body>", "k", "h") for n in range(30)]
    article = "<nav>Menu</nav><article><h1>Title</h1><p>One <b>two</b><p>Three<div class='comments'>Nice!</div></article><footer>End</footer><script>'</p>'</script>"
    rows = [*plain, (40, "http://b.example", article, "k", "h"), (41, None, None, "k", "h"), (42, "x", "a < b <", "k", "h")]
    found = {row["page_id"]: row["text"] for row in extract_main_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert found[3] == "Story 3 & more here"
    assert found[40] == "Title\nOne two\nThree"
    assert found[41] == "" and found[42] == "a < b <"


def test_main_text_leaves_out_templates_inside_articles(spark):
    box = "<div class='x1'><p>Read our other stories, they are much longer than this one</p></div>"
    own = [(n, "http://a.example/x", f"<main><p>Story {n} begins</p>{box}<p>It ends {n}</p></main>", "k", "h") for n in range(30)]
    copies = [(n, "http://b.example/x", f"<p>{n}</p><div><article><p>The same story</p><p>on all pages</p></article></div>", "k", "h") for n in range(30, 60)]
    found = {row["page_id"]: row["text"] for row in extract_main_text(spark.createDataFrame(own + copies, PAGE)).collect()}
    assert found == {n: f"Story {n} begins\nIt ends {n}" if n < 30 else "The same story\non all pages" for n in range(60)}


def test_names_do_not_remove_an_article():
    story = "<article><p>Story</p></article>"
    comment = "<div id='comments'><article class='comment'><p>Nice!</p></article><article><p>Agreed</p></article></div>"
    for html in (
        f"<div class='content with-sidebar'>{story}</div>", f"<div class='content with-sidebar'><p>Teaser</p>{story}{comment}</div>",
        "<main class='has-comments'><p>Story</p><div class='comments'>Nice!</div></main>", f"{story}{comment}", f"<nav>{story}</nav>{story}",
        "<article class='promo'><p>Story</p></article>", f"<article><p>Story</p>{comment}</article>",
    ):
        assert main_text(html, set()) == "Story", html


def test_archives_return_every_page(spark):
    long = "é" * 60
    html = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "a\r\n\r\nb" * 50}
    rows = [(n, f"http://h{n % 2}.example/{9 - n}" if n != 4 else None, text, "k", "h") for n, text in html.items()]
    found = {row["page_id"]: row for row in archive_round_trip(spark.createDataFrame(rows, PAGE)).collect()}
    for n, text in html.items():
        payload = (text or "").encode()
        assert (found[n]["payload_bytes"], found[n]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {n: row["refers_to"] for n, row in found.items()} == {1: None, 2: 1, 3: None, 4: None, 5: None, 6: None}


def test_subwords_round_trip(spark):
    texts = ["Hello  world", " a\nb\t", "漢字 😀 é", "", None, "x" * 200]
    pieces = piece_table(spark, tokenizer_file(MODEL))
    coded = encode_texts(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), pieces, ["id"])
    assert {row["id"]: row["text"] for row in decode_pieces(coded, pieces).collect()} == dict(enumerate(texts))


def test_documents_are_encoded_and_decoded(spark, tmp_path):
    texts = {1: "One  text, two", 2: "", 3: "漢字 é\n"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_pieces(spark, str(tmp_path)).collect()
    assert {row["doc_id"]: row["text"] for row in found} == texts
    assert all(row["n_pieces"] == len(row["ids"]) > 0 for row in found)


def test_subword_ids_equal_the_models_own(spark):
    path = tokenizer_file(MODEL)
    model, pieces = SentencePieceProcessor(model_file=path), piece_table(spark, path)
    rng = random.Random(3)
    parts = ["a", "th", "the", "ing", "e", " ", " ", "  ", "      ", "\n", "漢字", "😀", "é", "É", "x" * 70, "0", "12", ".", "http://", "tion", "information" * 9, "\t", SPACE]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(2000)] + ["Donaudampfschifffahrtsgesellschaft", " " * 100, "information" * 20_000]
    found = encode_texts(spark.createDataFrame(list(enumerate(texts)), "part long, text string"), pieces, ["part"])
    assert {row["part"]: row["ids"] for row in found.collect()} == {n: model.encode(text) for n, text in enumerate(texts)}


def test_unigram_pieces_are_those_of_the_best_path(spark):
    # A made-up model that lacks the letter "c" and whose scores don't tie.
    plain = {SPACE: -3.0, "a": -2.1, "b": -2.3, "ab": -3.05, "ba": -3.9, "aba": -5.5, f"{SPACE}a": -4.2, "bb": -4.7}
    rows = [(n, piece, score, None, None) for n, (piece, score) in enumerate(plain.items())] + [(100 + b, None, None, None, b) for b in range(256)]
    pieces = spark.createDataFrame(rows, "id int, piece string, score double, rank int, byte int")
    ids = {piece: n for n, piece in enumerate(plain)}

    def best(word):
        """Best score and pieces of all ways to cut ``word``."""
        if not word:
            return 0.0, []
        ways = [(plain.get(word[:n], BYTES_SCORE), word[:n], best(word[n:])) for n in range(1, min(3, len(word)) + 1) if n == 1 or word[:n] in plain]
        return max((score + rest[0], [ids.get(piece, 100 + ord(piece[0])), *rest[1]]) for score, piece, rest in ways)

    rng = random.Random(4)
    texts = ["".join(rng.choices("aabbc", k=rng.randrange(1, 10))) for _ in range(100)]
    found = encode_texts(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), pieces, ["id"]).collect()
    assert {row["id"]: row["ids"] for row in found} == {n: best(SPACE + text)[1] for n, text in enumerate(texts)}
    long = encode_texts(spark.createDataFrame([(1, "ab" * 40)], "id long, text string"), pieces, ["id"]).first()
    assert long["ids"] == [ids[SPACE], *[ids["ab"]] * 40]


def test_subwords_are_encoded_where_texts_lie(spark):
    pieces = piece_table(spark, tokenizer_file(MODEL))
    coded = decode_pieces(encode_texts(spark.range(9).selectExpr("id", "string(id) AS text"), pieces, ["id"]), pieces)
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert not [step for step in ("Exchange", "Sort", "Generate", "Join") if step in plan]


def test_no_texts_give_no_subwords(spark):
    pieces = piece_table(spark, tokenizer_file(MODEL))
    assert encode_texts(spark.createDataFrame([], "id long, text string"), pieces, ["id"]).isEmpty()
