"""The training-data operators against brute force, round trips and held-out rows.

All texts, pages and vectors here are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import random
import re
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeflow.llm import archive, language, licences, neardup, neighbours, packing, pieces, rules, toxicity, webtext
from tradeflow.llm.components import connected_components
from tradeflow.llm.shared import stored

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, score double"
ODD = [None, "", " ", "...", "a", "a  b", "x y z", "\n\n a\n b ", "日本語 テキスト", "word " * 3000, "no" * 5000, "it's <|endoftext|> <s>"]


def _prose(rng, vocabulary, n):
    return " ".join(rng.choice(vocabulary) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up prose in two languages, with copies, near copies and odd texts; ``score`` clashes with an output."""
    rng = random.Random(1)
    en = "the of and to river stone light window garden over under speaks walking".split()
    de = "der die und zu fluss stein licht fenster garten über unter spricht gehend".split()
    rows = [(i, _prose(rng, (en, de)[i % 2], rng.randint(60, 400)), ("en", "de")[i % 2], 0.0) for i in range(80)]
    rows += [(100 + i, rows[i][1], "en", 0.0) for i in range(4)]
    changed = rows[4][1].split()
    changed[10] = "changed"
    rows += [(110, " ".join(changed), "en", 0.0)]
    rows += [(200 + i, t, None, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def _rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def test_language_of_held_out_texts(docs):
    model = language.fit_language_model(docs.where("doc_id % 5 != 0"))
    found = _rows(language.identify_language(docs, model, F.col("text"), ["doc_id"]), "doc_id", "lang_pred", "score")
    assert all(found[i][0] == ("en", "de")[i % 2] for i in range(0, 80, 5))
    assert [found[200 + i] for i in range(4)] == [("und", 0.0)] * 4
    assert all(0 <= s <= 1 for _, s in found.values())


def test_digits_and_symbols_are_no_letters(spark, docs):
    signs = spark.createDataFrame([(1, "² ½ ①"), (2, "Ⅷ 12"), (3, "ß")], "`doc id` long, text string")
    found = _rows(language.identify_language(signs, language.fit_language_model(docs), F.col("text"), ["`doc id`"]), "`doc id`", "lang_pred")
    assert found[1] == found[2] == ("und",) and found[3] != ("und",)


def test_language_without_training_rows(docs):
    assert language.fit_language_model(docs.limit(0)) is None
    found = language.identify_language(docs, None, F.col("text"), ["doc_id"])
    assert {r.lang_pred for r in found.collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    clean, insults = [f"w{a}{b}ord" for a in "abcdefgh" for b in "abcdefgh"], ["grumbler", "nitwitted", "idiot"]
    rows = []
    for i in range(400):
        words = [rng.choice(clean) for _ in range(50)]
        if i % 4 == 0:
            words[5:8] = rng.sample(insults, 3)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(table.where("doc_id % 5 != 0"), table.where("toxic is not null and doc_id % 5 != 0"))
    found = _rows(toxicity.score_toxicity(table, model, F.col("text"), ["doc_id"]), "doc_id", "score")
    assert all((found[i][0] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0)
    assert found[900] == found[901] and found[900][0] < 0.5
    assert toxicity.fit_toxicity_model(table, table.limit(0)) is None


def test_licence_phrases_match_a_plain_search(spark):
    texts = [*ODD, "MIT License, Apache\nlicense; mit licensed", "the GNU General  Public License x GENERAL PUBLIC LICENSE", "Licensed under CC BY 4.0", "éMIT license", "mit license " * 500]
    table = spark.createDataFrame([*enumerate(texts), *[(i, "plain words only") for i in range(100, 250)]], "doc_id long, text string")
    found = _rows(licences.find_licences(table, F.col("text"), ["doc_id"]), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        hits = [(k, label) for k in range(len(w)) for p, label in phrases.items() if tuple(w[k : k + len(p)]) == p]
        places = [k for k, _ in hits]
        expected = (len(w), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({l for _, l in hits})))
        assert found[i][:5] == expected, text
    assert found[texts.index("Licensed under CC BY 4.0")][5] == "cc"


def test_a_notice_that_many_documents_carry_is_found(spark):
    texts = ["licensed under cc by nc 4 0" if i % 3 else "plain words only" for i in range(90)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = _rows(licences.find_licences(table, F.col("text"), ["doc_id"]), "doc_id", "labels")
    assert [found[i][0] for i in range(90)] == ["cc" if i % 3 else "" for i in range(90)]


def test_notices_in_capitals_are_found_where_their_words_are_common(spark):
    texts = [f(notice) for _, notice, _ in licences.TEMPLATES for f in (str.upper, str.title)]
    table = spark.createDataFrame([*enumerate(texts), *[(i, "under 0") for i in range(100, 250)]], "doc_id long, text string")
    found = _rows(licences.find_licences(table, F.col("text"), ["doc_id"]), "doc_id", "labels")
    assert [found[i][0] for i in range(len(texts))] == [label for label, _, _ in licences.TEMPLATES for _ in range(2)]


def test_notices_side_by_side_are_all_found(spark):
    pairs = list(itertools.combinations(licences.TEMPLATES, 2))
    rows = [(i, f"{a[1]} and {b[1]}") for i, (a, b) in enumerate(pairs)] + [(1000, " and ".join(notice for _, notice, _ in licences.TEMPLATES))]
    found = _rows(licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), F.col("text"), ["doc_id"]), "doc_id", "labels")
    assert [found[i][0] for i in range(len(pairs))] == [",".join(sorted({a[0], b[0]})) for a, b in pairs]
    assert found[1000][0] == ",".join(sorted({label for label, _, _ in licences.TEMPLATES}))


def test_quality_counts_match_a_plain_count(spark, docs):
    repeated = "one two three four five six seven eight nine ten " * 3 + "\nsame line\nsame line\n \n \n$$ <b>"
    table = docs.select("doc_id", "text", "lang").union(spark.createDataFrame([(300, repeated, "en")], "doc_id long, text string, lang string"))
    columns = "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    found = _rows(rules.assess_quality(table, F.col("text"), F.col("lang"), ["doc_id"]), *columns)
    for i, text, _ in table.collect():
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        seen = collections.Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if seen[x] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(w) < 20 or 100 * len(covered) > 30 * len(w)
        assert found[i][:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed), text[:50]
        assert not (failed and found[i][6])
    assert found[0][6] and found[1][6]


def test_every_language_has_its_own_reference(spark):
    """Few Japanese texts among many Russian ones; all are made up."""
    russian, japanese = "это простой рассказ о лесе и реке " * 12, "これは、森と川の話です。 " * 30
    texts = [(i, f"{russian} {'абвгдежз'[i % 8] * 9}", "ru") for i in range(40)] + [(100 + i, f"{japanese}{i}", ("ja", "ja-JP")[i % 2]) for i in range(4)]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = _rows(rules.assess_quality(table, F.col("text"), F.col("lang"), ["doc_id"]), "doc_id", "character_distance", "word_distance")
    assert all(distance < 0.05 and words is None for distance, words in found.values())
    assert rules.assess_quality(table.limit(0), F.col("text"), F.col("lang"), ["doc_id"]).collect() == []


def test_near_duplicates_match_all_pairs(docs):
    found = _rows(neardup.near_duplicates(docs, F.col("doc_id"), F.col("text")), "id", "class_id")
    shingles = {}
    for r in docs.where("doc_id < 200").collect():
        w = r.text.split()
        shingles[r.doc_id] = set(zip(*[w[k:] for k in range(5)], strict=False))
    for a, b in itertools.combinations(shingles, 2):
        alike = len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        assert (found[a] == found[b]) == (alike >= 0.8), (a, b, alike)
    assert [found[200 + i] for i in range(4)] == [(200 + i,) for i in range(4)]
    assert neardup.near_duplicates(docs.limit(0), F.col("doc_id"), F.col("text")).count() == 0


def test_copies_of_an_original_with_a_middle_id_are_one_class(spark):
    rng = random.Random(3)
    original = [f"w{rng.randrange(3000)}" for _ in range(204)]
    rows = [(150, " ".join(original))]
    for i in (i for i in range(301) if i != 150):
        changed = list(original)
        for at in rng.sample(range(10, 194), 4):
            changed[at] = f"x{i}y{at}"
        rows.append((i, " ".join(changed)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = _rows(neardup.near_duplicates(table, F.col("doc_id"), F.col("text")), "id", "class_id")
    alike = [neardup.aligned_similarity(*neardup.kmers([rows[0][1], text], 5), 0.8) >= 0.8 for _, text in rows]
    assert {found[i] for (i, _), near in zip(rows, alike, strict=True) if near} == {(0,)}


def test_texts_that_are_less_alike_are_seldom_aligned(spark, monkeypatch):
    # made-up texts: each differs from one original in 8 words of 204, so that no two are near-duplicates
    rng = random.Random(5)
    original = [f"w{rng.randrange(3000)}" for _ in range(204)]
    rows = []
    for i in range(200):
        changed = list(original)
        for at in rng.sample(range(5, 199), 8):
            changed[at] = f"x{i}y{at}"
        rows.append((i, " ".join(changed)))
    aligned = []

    def counted(df):
        table = stored(df)
        if "same" in df.columns:
            aligned.append(table.count())
        return table

    monkeypatch.setattr(neardup, "stored", counted)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = neardup.near_duplicates(table, F.col("doc_id"), F.col("text"))
    assert found.select("class_id").distinct().count() == 200
    assert sum(aligned) <= 200


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    found = _rows(connected_components(edges), "node", "component")
    assert found == {i: (0,) for i in range(41)} | {100: (100,), 101: (100,)}


def test_pieces_equal_the_library(docs):
    import sentencepiece

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = _rows(pieces.encode_pieces(docs, F.col("text"), ["doc_id"], path), "doc_id", "ids", "decoded")
    digests = _rows(pieces.piece_digests(docs, F.col("text"), ["doc_id"], path), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    for r in docs.collect():
        ids = library.encode(r.text or "")
        assert found[r.doc_id] == (ids, library.decode(ids)), r.text
        sums = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        assert digests[r.doc_id] == (len(ids), *sums)


def _best_fit(lengths, capacity):
    """Sequences that best-fit decreasing needs."""
    room = []
    for n in sorted(lengths, reverse=True):
        fits = [k for k, r in enumerate(room) if r >= n]
        if fits:
            room[min(fits, key=room.__getitem__)] -= n
        else:
            room.append(capacity - n)
    return len(room)


def test_plans_are_never_worse_than_best_fit():
    rng = random.Random(6)
    for _ in range(300):
        capacity = rng.choice([10, 50, 256])
        lengths = [rng.randint(1, rng.choice([capacity, capacity // 2])) for _ in range(rng.randint(1, 60))]
        slots, used = packing.plan_sequences(collections.Counter(lengths), capacity)
        assert -(-sum(lengths) // capacity) <= used <= _best_fit(lengths, capacity), (capacity, lengths)
    assert packing.plan_sequences({}, 10) == ([], 0)


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")  # the same vocabulary in another library
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs, F.col("text"), ["doc_id"], path, capacity=256).toPandas()
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = rows[rows.doc_id == r.doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 256).all()
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    assert rows.sequence_id.nunique() <= _best_fit(rows.length.tolist(), 256)
    assert packing.pack_documents(docs.limit(0), F.col("text"), ["doc_id"], path).count() == 0


def test_neighbours_find_nine_in_ten(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16))
    vectors[700:760] = vectors[0]  # many equal vectors: ties go to the smaller id
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [])]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), "vec_id", "embedding").toPandas()
    hits = 0
    for q, rows in found.groupby("query_id"):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        hits += len(set(best) & set(rows.vec_id))
        assert rows["rank"].tolist() == list(range(1, 21)) and np.allclose(rows.score, scores[rows.vec_id])
    assert found.query_id.nunique() == 75 and hits >= 0.9 * 20 * 75
    assert found[found.query_id == 0].vec_id.tolist() == list(range(700, 720))


def test_archive_gives_back_every_record(spark, tmp_path):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/1", long), (2, "http://a/2", long), (3, None, "short"), (4, "http://a/4", "short"), (5, "x", None), (6, "x", "<p>other</p>" * 100), (6, "x", "<p>other</p>" * 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    archive.write_archive(pages, folder)
    assert archive.read_payloads(spark, folder).count() == 4
    found = {r.page_id: r for r in archive.read_pages(spark, folder).collect()}
    assert (found[1].record_type, found[1].refers_to, found[2].record_type) == ("revisit", 2, "response")
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    records = archive.read_records(spark, folder).collect()
    assert len(records) == len(rows)
    for r in records:
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        payload = b"" if r.page_id == 1 else next((h or "").encode() for i, _, h in rows if i == r.page_id)
        assert body == payload + b"\r\n\r\n" and f"Content-Length: {len(payload)}".encode() in head


def test_web_text_keeps_the_article_and_drops_what_a_host_repeats(spark):
    frame = "Welcome to our site with many stories for every reader"
    pages = [
        (1, "http://h.example/1", f"<nav>Menu</nav><article><h1>T&amp;T</h1><p><b>bold</b>er\n text<div class='comments'>nice</div></article><footer>foot</footer>"),
        (2, "http://h.example/2", f"<div>{frame}</div><p>First story of the day.</p>"),
        (3, "http://h.example/3", f"<div>{frame}</div><p>Second tale of the night.</p><script>x('</p>')</script>"),
        (4, "http://other.example/3", f"<div>{frame}</div>"),
        (5, None, None),
        (6, "http://h.example/6", "plain &lt;text&gt;"),
    ]
    found = _rows(webtext.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id", "text", "n_chars")
    texts = ["T&T bolder text", "First story of the day.", "Second tale of the night.", frame, "", "plain <text>"]
    assert found == {i + 1: (t, len(t)) for i, t in enumerate(texts)}


@pytest.mark.parametrize(
    "html",
    [
        "<div class='content has-sidebar'><article>Story</article><div class='comments'><article>Nice</article></div></div>",
        "<div class='sidebar wrap'><article><p>Story</p></article><div id='comments'><article>Nice</article></div></div>",
        "<article class='post share-enabled'>Story<div class='share'>Tell</div></article><div class='related'><article>More</article></div>",
        "<main><div class='promo'><article>Story</article></div></main>",
        "<form action='/'><main>Story<form>Search</form></main></form>",
        "<article>Story</article><article class='comment'>Nice</article><aside><article>More</article></aside>",
        "<div class='with-sidebar'><p>Story</p></div><div class='sidebar'>Links</div>",
    ],
)
def test_names_of_elements_never_remove_the_article(html):
    assert webtext.page_text(html)[0] == "Story"


def test_web_text_without_article_elements_keeps_what_some_pages_share(spark):
    frame = "Welcome to our site with many stories for every reader"
    shared = "This paragraph of twelve words or more stands on several pages of the host"
    pages, texts = [], {}
    for i in range(12):
        own = f"{frame} and page {i} goes on from there in its own words"
        body = [own, shared] if i % 3 == 0 else [own]
        pages.append((i, f"http://h.example/{i}", f"<div>{frame}</div>" + "".join(f"<p>{b}</p>" for b in body)))
        texts[i] = (" ".join(body),)
    found = _rows(webtext.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id", "text")
    assert found == texts


def test_articles_lose_what_their_host_repeats_but_not_their_own_text(spark):
    notice = "All stories on this site may be printed for use in schools"
    release = "The town opens its new bridge over the river on the first day of May"
    pages, texts = [], {}
    for i in range(8):
        own = f"Story {i} " + " ".join(f"w{i}x{j}" for j in range(30))
        pages.append((i, f"http://a.example/{i}", f"<article><p>{own}</p><p>{notice}</p><p>End of {i}</p></article>"))
        texts[i] = (f"{own} End of {i}",)
    pages.append((10, "http://a.example/10", f"<article>Short</article><footer>{notice}</footer>"))
    texts[10] = ("Short",)
    for i in (8, 9):  # two versions of one article
        pages.append((i, f"http://b.example/{i}", f"<article><p>{release}</p><p>Version {i}</p></article>"))
        texts[i] = (f"{release} Version {i}",)
    found = _rows(webtext.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id", "text")
    assert found == texts
