"""Each operator against a plain version of itself on small tables made up for the test."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from homestat.llm import (benchmark_overlap, bpe, chat_perspectives, exact_dedup, line_dedup, near_duplicates, personal_data,
                          site_trees, toxicity, url_rules)
from homestat.llm.word_hashes import ngram_set

WORDS = [a + b for a in "ba de fi go lu mi no pa ra su".split() for b in "ker lin mot nas pol".split()]
DOCS = "doc_id long, text string, hash string, row string, key string"  # the last three clash with names used inside


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in texts], DOCS)


def test_exact_copies_with_nulls_long_texts_and_repeated_rows(spark):
    long = prose(1, 3000)
    texts = [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (5, long), (6, long), (7, long + "."), (None, "b")]
    rows = exact_dedup.find_exact_copies(documents(spark, texts), size=100).collect()
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in rows)
    assert found == [(0, 0, 1), (1, 2, 3), (2, 2, 3), (2, 2, 3), (3, 4, 2), (4, 4, 2), (5, 6, 2), (6, 6, 2), (7, 7, 1)]
    assert sum(r.kept for r in rows) == 5


def test_blocks_with_the_same_hash_are_told_apart(spark):
    texts = [(1, "abcd"), (2, "abce"), (3, "abcd"), (4, "ab"), (5, "cdab")]
    named = exact_dedup.name_documents(documents(spark, texts), 2, lambda block: F.length(block).cast("long")).collect()
    names = {r.doc_id: (r.level, r.name) for r in named}
    assert names[1] == names[3] and len(set(names.values())) == 4


def test_personal_data(spark):
    # Made-up addresses and well-known test numbers.
    text = "mail é x@y.org, 10.0.0.1 or 300.1.1.1, card 4111 1111 1111 1111, tel +1 (017) 555-7713, iban GB82 WEST 1234 5698 7654 32"
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, [(1, text), (2, None), (3, "+" * 5000)])).collect()}
    spans = [(s.kind, text[s.start:s.end]) for s in [*rows[1].base, *rows[1].further]]
    assert spans == [("email", "x@y.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713"),
                     ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert not rows[2].base and not rows[3].base


def test_url_rules(spark):
    urls = [None, "no scheme", "http://A.Org/x?y", "https://b.example.org/es/1", "http://example.org", "http://xorg/", "http://f.com/fr/?a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.SITE_RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.org", "/x", "org/", "allow"),
                     3: ("b.example.org", "/es/1", "example.org/es/", "block"), 4: ("example.org", "", None, "allow"),
                     5: ("xorg", "/", None, "allow"), 6: ("f.com", "/fr/", "com/fr/", "allow")}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 7 = 0")
    levels = url_rules.build_cascade(listed, universe)
    wrong = universe.where(url_rules.is_listed(F.col("key"), levels) != (F.col("key") % 7 == 0))
    assert wrong.count() == 0


@pytest.mark.parametrize("piece_chars", [5, 40])
def test_joined_pieces_encode_like_the_whole_text(spark, piece_chars):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    r = random.Random(3)
    parts = ["a", " ", "  ", "\n", "'s", "1", "é", "😀", "<|endoftext|>", "<|", "x" * 30, "日本", "\xa0"]
    texts = ["", None, *["".join(r.choice(parts) for _ in range(60)) for _ in range(40)]]
    whole = Tokenizer.from_file(path)
    rows = bpe.encode_texts(documents(spark, list(enumerate(texts))), path, piece_chars=piece_chars).collect()
    assert {x.doc_id: x.ids for x in rows} == {i: whole.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


@pytest.mark.parametrize("block_ngrams", [1_000_000, 300])
def test_similar_documents_match_brute_force(spark, block_ngrams):
    base = prose(5, 120).split()
    texts = [(i, " ".join(base[:100 + i] + ["new"] * (i % 3))) for i in range(12)]
    texts += [(20, texts[0][1]), (21, prose(6, 80)), (22, None), (23, ""), (24, "one two"), (25, "One, two!")]
    sets = {i: set(ngram_set(t, 5).tolist()) for i, t in texts}
    alike = {i: [j for j in sets if j != i and (sets[i] == sets[j] or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))] for i in sets}
    rows = {r.doc_id: r for r in near_duplicates.link_documents(documents(spark, texts), block_ngrams=block_ngrams).collect()}
    assert {i: r.n_links for i, r in rows.items()} == {i: len(x) for i, x in alike.items()}
    assert all(rows[i].class_id == rows[j].class_id for i in alike for j in alike[i])
    assert rows[21].class_id == 21 and rows[25].class_id == 24


def test_benchmark_passages_are_found_with_changed_words(spark):
    item = prose(8, 30).split()
    changed = [w if i % 11 else "other" for i, w in enumerate(item)]
    texts = [(1, prose(9, 50) + " " + " ".join(item)), (2, " ".join(changed)), (3, prose(10, 500)), (4, None), (5, " ".join(item[:8])), (2, " ".join(changed)),
             (6, "so two words"), (7, " ".join(item[5:25]) + " x " + " ".join(item))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "two words"), (10, "Two words!")], "item_id long, text string")
    for bits in (1 << 6, 1 << 26):  # a filter that lets everything through, and a fitting one
        found = benchmark_overlap.find_overlaps(documents(spark, texts), benchmark, bits).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7), (2, 7), (6, 10), (6, 10), (7, 7)]
        assert {(r.doc_id, r.start_word, r.end_word, r.matched_words) for r in found if r.doc_id in (1, 7)} == {(1, 50, 80, 30), (7, 21, 51, 30)}
    assert benchmark_overlap.find_overlaps(documents(spark, texts), benchmark.limit(0)).count() == 0
    assert benchmark_overlap.find_overlaps(documents(spark, []), benchmark).count() == 0


def test_overlaps_equal_comparing_every_place(spark):
    r = random.Random(6)
    items = [prose(i, r.randint(12, 40)).split() for i in range(200, 212)]
    texts = []
    for i in range(60):
        part = r.choice(items)[r.randint(0, 8):]
        part = [w if r.random() > 0.05 else "changed" for w in part]
        texts.append(prose(i + 300, r.randint(0, 30)).split() + part + prose(i + 400, r.randint(0, 30)).split())
    expected = set()
    for d, text in enumerate(texts):
        for k, item in enumerate(items):
            for shift in range(1 - len(item), len(text)):
                same = np.array([text[p] == item[p - shift] for p in range(max(0, shift), min(len(text), shift + len(item)))])
                a, b = benchmark_overlap._best_stretch(same)
                # Of at least 18 words with few changes in them, some mask always finds a window.
                if b - a >= 18 and same[a:b].sum() >= 0.9 * (b - a):
                    expected.add((d, k))
    found = benchmark_overlap.find_overlaps(documents(spark, [(i, " ".join(t)) for i, t in enumerate(texts)]),
                                            spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    found = {(x.doc_id, x.item_id) for x in found.collect()}
    assert expected and expected <= found


def test_repeated_passages_leave_the_later_document(spark):
    passage = "\n".join(prose(i, 15) for i in range(20, 24))
    texts = [(1, f"first\n{passage}\nend"), (2, f"other\n{passage}\nmore"), (3, "first\nown words"), (4, None), (5, f"{passage}\n{passage}")]
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert found[1] == (texts[0][1], 0) and found[2] == ("other\nmore", 4) and found[3] == ("first\nown words", 0) and found[4] == (None, 0)
    assert found[5][1] >= 4


def test_passages_are_found_whose_lines_stood_alone_before(spark):
    lines = [prose(i, 8) for i in range(50, 54)]
    texts = [*enumerate(lines), (10, "\n".join(["a", *lines, "b"])), (11, "\n".join(["c", *lines, "d"]))]
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert found[10] == (texts[4][1], 0) and found[11] == ("c\nd", 4)


def test_line_runs_match_wherever_they_stand():
    lines, words = np.array([-5, 7, 9, 2**62, 3]), np.array([8, 8, 8, 25, 1])
    runs = set(line_dedup.line_runs(lines, words, 20).tolist())
    assert runs & set(line_dedup.line_runs(np.array([1, 1, -5, 7, 9]), np.array([2, 0, 8, 8, 8]), 20).tolist())
    assert not runs & set(line_dedup.line_runs(np.array([7, -5, 9]), np.array([8, 8, 8]), 20).tolist())
    assert not len(line_dedup.line_runs(lines[:2], words[:2], 20)) and not len(line_dedup.line_runs(lines[:0], words[:0], 20))


def test_patience_diff_pairs_equal_lines_in_order():
    r = random.Random(4)
    for _ in range(300):
        a, b = ([r.choice("abcdef") for _ in range(r.randint(0, 12))] for _ in range(2))
        pairs = line_dedup.patience_diff(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p < q and s < t for (p, s), (q, t) in zip(pairs, pairs[1:]))


def test_words_seen_before_are_not_looked_up_again(monkeypatch):
    monkeypatch.setattr(toxicity, "KEPT_WORDS", 40)
    texts = [prose(i, 30) + " " + WORDS[i] * 2 for i in range(12)] + [None, "", "unknown", " ".join(["Baker"] * 300)]
    terms = sorted({t for word in WORDS for t in toxicity.word_terms(word)})
    hashes = np.sort(np.array([toxicity.xxhash.xxh64_intdigest(t, toxicity.HASH_SEED) for t in terms], np.uint64).view(np.int64))
    vocabulary, asked = toxicity.Vocabulary(hashes), []
    look_up = vocabulary._look_up
    monkeypatch.setattr(vocabulary, "_look_up", lambda words: asked.append(set(words)) or look_up(words))
    got = [found for at in range(0, len(texts), 2) for found in vocabulary.read(texts[at:at + 2])]
    assert not asked[0] & set().union(*asked[1:])
    for text, (numbers, counts) in zip(texts, got):
        expected = toxicity.Counter()
        for word, n in toxicity.count_words(text).items():
            for t in toxicity.word_terms(word):
                at = np.flatnonzero(hashes == np.uint64(toxicity.xxhash.xxh64_intdigest(t, toxicity.HASH_SEED)).view(np.int64))
                expected.update({int(i): n for i in at})
        assert list(zip(numbers.tolist(), counts.tolist())) == [(i, min(n, 255)) for i, n in sorted(expected.items())]


def test_new_words_share_the_look_up_of_their_beginnings(monkeypatch):
    hashes = np.sort(np.array([toxicity.xxhash.xxh64_intdigest(t, toxicity.HASH_SEED) for t in toxicity.word_terms("gardening")], np.uint64).view(np.int64))
    vocabulary, asked = toxicity.Vocabulary(hashes), []
    numbers = vocabulary._numbers
    monkeypatch.setattr(vocabulary, "_numbers", lambda terms: asked.extend(terms) or numbers(terms))
    (first, _), = vocabulary.read(["gardening"])
    (second, _), = vocabulary.read(["gardener"])
    assert len(first) == 4 and len(second) == 3 and set(second) < set(first)
    assert asked.count("garden*") == 1 and "gardener" in asked


def test_toxicity_holds_on_unseen_texts(spark):
    # "grumbag" and "snivelor" are made-up insults.
    texts = [(i, prose(i, 40) + (f" {['grumbag', 'snivelor'][i % 2]} " if i % 5 == 0 else " ") + prose(i + 900, 10)) for i in range(300)]
    docs = documents(spark, [*texts, (500, None), (501, "")])
    labels = docs.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 5 == 0, 1).otherwise(0).alias("toxic"))
    scores = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.learn_examples(docs, labels)).collect()}
    assert all(scores[i].predicted == (i % 5 == 0) for i in range(300)) and scores[500].predicted == scores[501].predicted == 0
    assert scores[205].terms and scores[205].neighbours


def test_an_insult_counts_even_if_it_always_stood_beside_another(spark):
    # "grumbag" and "snivelor" are made-up insults.
    texts = [(i, prose(i, 40) + (" grumbag" + " snivelor" * (i % 2) if i % 5 == 0 else "")) for i in range(200)]
    docs = documents(spark, [*texts, (300, prose(300, 40) + " snivelor"), (301, prose(301, 40))])
    labels = docs.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 5 == 0, 1).otherwise(0).alias("toxic"))
    scores = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.learn_examples(docs, labels)).collect()}
    assert scores[300].predicted == 1 and "snivelor" in scores[300].terms and scores[301].predicted == 0


def test_nearest_examples_are_exact(monkeypatch):
    monkeypatch.setattr(toxicity, "RARE", 20)
    r = np.random.default_rng(1)
    counts = r.integers(1, 9, (900, 60)) * (r.random((900, 60)) < np.repeat([0.3, 0.06, 0.01], 20))  # common, middle and rare terms
    counts[5] = counts[700]
    weights, held = r.random(60) + 0.1, (counts > 0).sum(axis=0)
    texts = [(np.flatnonzero(c), c[c > 0].astype(np.uint8)) for c in counts]
    index = toxicity.TermIndex([toxicity.pack(*t) for t in texts], weights, held)
    assert len(index.rows) and len(index.largest) and (held <= 20).any()
    vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * weights
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for q, (places, cosines) in zip(vectors, index.nearest(texts, 10)):
        expected = np.sort(vectors @ q)[::-1][:10]
        assert np.allclose(cosines, expected[expected > 1e-6], atol=2e-5) and np.allclose(vectors[places] @ q, cosines, atol=2e-5)


def test_a_text_labelled_both_ways_counts_as_toxic(spark):
    texts = [(i, prose(i, 30) + (" grumbag" if i % 5 == 0 else "")) for i in range(60)]  # "grumbag" is a made-up insult
    docs = documents(spark, [*texts, (100, texts[0][1]), (101, texts[5][1])])
    labels = docs.select("doc_id", F.when((F.col("doc_id") % 5 == 0) & (F.col("doc_id") < 100), 1).otherwise(0).alias("toxic"))
    learnt = toxicity.learn_examples(docs, labels)
    assert len(learnt.toxic) == 60 and learnt.toxic.sum() == 12


def test_page_text(spark):
    html = ("<html><head><title>t</title></head><body><nav><a href=/>menu</a></nav><form><article><header><h1>A &amp; B</h1></header>"
            "<p><b>one<br>two<br><p>three</p><aside>see also</aside><ul><li>x<li>y</ul></article></form>"
            "<div class='comments'><article>reply</article></div><footer>&copy;</footer>")
    pages = spark.createDataFrame([(1, "http://a.org/", html, "x"), (2, None, None, "y")], "page_id long, url string, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in site_trees.extract_text(pages).collect()}
    assert found == {1: ("A & B\none two\nthree\nx\ny", 23), 2: ("", 0)}


def page_text(spark, pages):
    return sorted((r.page_id, r.text) for r in site_trees.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect())


@pytest.mark.parametrize("n", [5, 9, 10, 20])
def test_repeated_notices_are_low_nodes_of_their_site(spark, n):
    pages = [(i, "http://a.org/", f"<body><div><p>Same words on every page</p></div><section><p>{prose(i, 30)}</p></section>") for i in range(n)]
    assert page_text(spark, pages) == [(i, prose(i, 30)) for i in range(n)]


def test_labels_inside_an_article_do_not_remove_its_parts(spark):
    html = ("<article><h2 id='discussion'>Discussion</h2><section id='related-work'><p class='alert'>Mind {0} gap.</p></section>"
            "<pre>run <span class='hljs-comment'># it</span> now</pre><div class='notice'><p>We use the same words.</p></div>"
            "<div class='ad'>Buy {0}</div><section id='comments'><p>First {0}!</p></section></article><p>see <span class='share'>this</span> too</p>")
    pages = [(i, "http://a.org/", html.format(prose(i, 2))) for i in range(6)]
    expected = "Discussion\nMind {0} gap.\nrun # it now"
    assert page_text(spark, pages) == [(i, expected.format(prose(i, 2))) for i in range(6)]
    assert page_text(spark, pages[:1]) == [(0, expected.format(prose(0, 2)) + "\nWe use the same words.\nsee too")]


def test_copies_of_a_page_keep_its_text(spark):
    pages = [(i, "http://a.org/", f"<body><div><h1>Title</h1><p>{prose(1, 30)}</p></div>") for i in range(12)]
    assert page_text(spark, pages) == [(i, "Title\n" + prose(1, 30)) for i in range(12)]


def test_every_speaker_gets_a_view(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", None), (1, 2000, "ann", "bye"), (None, 1, None, "x")]
    rows = chat_perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    ann = sorted((r for r in rows if r.perspective == "ann"), key=lambda r: r.start)
    text = "".join(r.rendered for r in ann)
    assert len(rows) == 9 and all(text[r.start:r.end] == r.rendered for r in ann)
    assert [text[r.train_start:r.train_end] for r in ann if r.train_start] == ["hi <\\|im_end|><|im_end|>", "bye<|im_end|>"]
    assert "<|im_start|>user name=bob\n<|im_end|>" in text


def test_rows_without_or_with_the_same_doc_id_are_dropped_one_by_one(spark, scratch):
    item, near = prose(40, 30), prose(41, 100)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [(None, prose(42, 50)), (7, prose(43, 50))]
    docs = documents(spark, [*clean, (None, item), (7, "so " + item)])
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch).collect()
    assert {(r.doc_id, r.text) for r in kept} == set(clean)
    copies = [(None, near), (None, near + " end"), (None, near + " end"), (7, prose(44, 60)), (7, prose(44, 60) + " end")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, [*clean, *copies]), scratch).collect()
    assert len(kept) == 4 and set(clean) < {(r.doc_id, r.text) for r in kept}
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, [(3, near), (3, near), (4, near + " end"), (None, "so " + near)]), scratch).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(3, near)]


def test_empty_tables(spark):
    none = documents(spark, [])
    assert exact_dedup.find_exact_copies(none).count() == 0
    assert near_duplicates.link_documents(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(none, toxicity.learn_examples(none, labels)).count() == 0
    assert site_trees.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_digests_of_empty_text():
    codec = bpe.Codec(open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE), encoding="utf-8").read())
    assert bpe.round_trip_digests(codec, codec.encode("")) == (0, *[hashlib.sha256(b"").hexdigest()] * 2)
