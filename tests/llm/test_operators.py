"""Every operator against a plain version on small made-up rows, odd ones included.

All texts, addresses, numbers and credentials here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storeline.llm import similarity
from storeline.llm.byte_pairs import WORDS, decode_documents, encode_documents, load_ranks, rank_file
from storeline.llm.disclosure import find_personal_data, sanitised_texts
from storeline.llm.exact_copies import drop_exact_copies, exact_copies
from storeline.llm.language import identify_languages
from storeline.llm.mixture import mix_sources, mixed_documents
from storeline.llm.repetition import judge_repetition, keep_good_texts
from storeline.llm.secret_scan import find_secrets
from storeline.llm.token_counts import count_in_chunks, count_texts, load_tokenizer
from storeline.llm.url_filter import Rule, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "A b", "é ü x", "x" * 3000, "same line\nsame line\n\nother", "a b c d e " * 30]
COLUMNS = "doc_id long, text string, lang string, source string, kept string, n_shingles string"


def documents(spark, texts, lang="en", source="s"):
    """Documents with two extra columns whose names clash with result columns."""
    rows = [(i, text, lang, source, "extra", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def made_up_copies(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(2000)]
    passage, texts = [rng.choice(vocabulary) for _ in range(40)], []
    for group in range(30):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 9, 20, 80]))] + passage * (group % 3 == 0)
        for _ in range(rng.choice([1, 2, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("percent", "width", "region_elements"), [(90, 3, 400_000), (80, 5, 4_000)])
def test_similar_texts_finds_every_link(spark, monkeypatch, percent, width, region_elements):
    monkeypatch.setattr(similarity, "REGION_ELEMENTS", region_elements)
    texts = made_up_copies(3) + ODD
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in similarity.similar_texts(documents(spark, texts), percent, width).collect()}
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= percent * (len(a) + len(sets[j]) - shared):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_a_large_region_of_near_copies_does_not_multiply(spark, monkeypatch):
    choice, common = random.Random(6), range(1000, 1200)
    sets = [set(common) - set(choice.sample(common, k)) | {choice.randrange(1 << 40) for _ in range(k)}
            for k in (choice.randrange(3, 18) for _ in range(300))]
    written, rows = similarity.written, []

    def counted(table, label):
        table = written(table, label)
        rows.append(table.count())
        assert sum(rows) <= 4 * len(sets)
        return table
    monkeypatch.setattr(similarity, "written", counted)
    monkeypatch.setattr(similarity, "REGION_ELEMENTS", 2_000)
    region = spark.createDataFrame([(1, i, len(s), list(s)) for i, s in enumerate(sets)],
                                   "region long, member long, size long, difference array<long>")
    links = similarity.links_in_large_regions(region, 90).collect()

    def groups(pairs):
        root = list(range(len(sets)))
        for a, b in pairs:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
        return root
    linked = lambda a, b: 100 * len(a & b) >= 90 * len(a | b)
    assert all(linked(sets[a], sets[b]) for a, b in links)
    expected = groups((i, j) for i in range(len(sets)) for j in range(i) if linked(sets[i], sets[j]))
    assert 1 < len(set(expected)) < len(sets) and groups(links) == expected


def test_shared_facets_across_batches():
    choice = random.Random(4)
    rows = sorted((choice.randrange(40), choice.randrange(6)) for _ in range(120)) + [(99, 1)]
    holders = defaultdict(set)
    for facet, member in rows:
        holders[facet].add(member)
    expected = sorted((m, f & 1, min(held)) for f, held in holders.items() if len(held) > 1 for m in held)
    for size in (1, 2, 3, 7, 200):
        batches = [pa.RecordBatch.from_pydict({"member": [m for _, m in rows[k:k + size]], "facet": [f for f, _ in rows[k:k + size]]})
                   for k in range(0, len(rows), size)]
        found = [tuple(row.values()) for batch in similarity._shared_facets(iter(batches)) for row in batch.to_pylist()]
        assert sorted(found) == expected


def test_exact_copies_ignore_white_space(spark):
    texts = ODD + ["long text " * 900, "long  text " * 900, "longtext" * 900, "a b", "Ab"]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), i))
    found = {r.doc_id: r for r in exact_copies(documents(spark, texts)).collect()}
    for text, members in groups.items():
        for _, i in members:
            assert found[i].keep_id == min(members)[1] and found[i].group_size == len(members)
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = drop_exact_copies(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns and kept.count() == len(groups)


def test_repetition_figures(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (5, 30, 200)] + made_up_copies(2)[:20]
    for row in judge_repetition(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(5)}
        longest = max((n for n in range(1, len(words)) for k in range(len(words) - n + 1)
                       if words[k:k + n] in [words[j:j + n] for j in range(k + 1, len(words) - n + 1)]),
                      default=0) if len(words) < 40 else row.longest_repeat
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.longest_repeat) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), longest)
    assert keep_good_texts(documents(spark, texts)).columns == documents(spark, []).columns


def test_pasted_passages_are_rejected(spark):
    def text(n_words, *passages):
        """Distinct words in which each passage of the given length stands twice."""
        parts = [[f"p{k}x{i}" for i in range(length)] for k, length in enumerate(passages)]
        rest = [f"w{i}" for i in range(n_words - 2 * sum(passages))]
        return " ".join(word for part in parts for word in [*part, rest.pop(), *part, rest.pop()]) + " " + " ".join(rest)

    texts = [text(1600, 150), text(1000, 40, 40), text(2000, 60), text(140, 13), text(1000, 40)]
    found = {r.doc_id: r for r in judge_repetition(documents(spark, texts)).collect()}
    assert not any(r.base_failed for r in found.values())
    assert [found[i].kept for i in range(5)] == [False, False, False, True, True]


def test_mixture_meets_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), "en", source, "x", "y")
            for i, source in enumerate(["a"] * 4000 + ["b"] * 900 + ["c"] * 50 + [None] * 500)]
    table = spark.createDataFrame([*rows, (9999, None, None, "a", None, None)], COLUMNS)
    found = mix_sources(table).join(table.select("doc_id", "source"), "doc_id")
    sums = found.groupBy("source").agg(F.max("source_size").alias("size"), F.max("target").alias("target"),
                                       F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert sum(r.target for r in sums) == pytest.approx(1.5 * sum(r["size"] for r in sums))
    assert all(abs(r.taken - r.target) <= 7 and r.target <= 2 * r["size"] + 1e-6 for r in sums)
    assert mixed_documents(table).count() == found.agg(F.sum("copies")).first()[0]


def test_byte_pairs_equal_library_and_round_trip(spark):
    import tiktoken
    texts = ODD + ["don't  stop<|endoftext|>  now ", "日本語 漢字　かな"] + made_up_copies(4)[:5]
    path = rank_file()
    library = tiktoken.Encoding("own", pat_str=WORDS.pattern, mergeable_ranks=load_ranks(path).ranks, special_tokens={})
    for row in decode_documents(encode_documents(documents(spark, texts), path), path).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_token_counts_equal_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = load_tokenizer(path)
    count = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))
    texts = [*ODD, "a <|endoftext|> b", "word, and more. " * 5000, "y" * 40_000]
    assert count_texts(pa.array(texts), path).tolist() == [count(t) for t in texts]
    rng = random.Random(2)
    for _ in range(100):
        text = "".join(rng.choice(["a", " ", "\n", "  ", "'s", "<|endoftext|>", "<|end", "é", "..."]) for _ in range(200))
        assert count_in_chunks(tokenizer, text, chunk=40, overlap=4) == count(text)


def test_languages_are_learned(spark):
    rng = random.Random(3)
    sounds = {"xx": ["ka", "to", "mi"], "yy": ["sch", "ein", "ung"], "zz": ["oux", "ère", "que"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(20)), lang, "s", None, None)
            for i, lang in enumerate(list(sounds) * 60)]
    table = spark.createDataFrame([*rows, (998, None, "xx", "s", "", ""), (999, "12 34", None, None, "", "")], COLUMNS)
    found = {r.doc_id: r for r in identify_languages(table, F.col("doc_id") % 3 != 9).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, *_ in rows)
    assert found[998].lang_pred == found[999].lang_pred == "und"
    nothing = identify_languages(table.where("lang is null"), F.lit(True)).collect()
    assert [r.lang_pred for r in nothing] == ["und"]


def test_secrets_and_random_strings(spark):
    rng = random.Random(4)
    hexes = ["".join(rng.choices("0123456789abcdef", k=24)) for _ in range(60)]
    keys = ["AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16)) for _ in range(60)]
    texts = [f'the quick brown foxes password = "{h}" and later {k} came along quietly' for h, k in zip(hexes, keys)]
    texts += [None, "", "plain words only", "x" * 5000]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    assert all(found[i] == ["assign", "hex", "access"] for i in range(60))
    assert not any(found[i] for i in range(60, 64))


def test_bare_keys_with_slashes_and_hyphens(spark):
    # Made-up keys, none of them in use anywhere.
    rng = random.Random(5)
    hexes = ["".join(rng.choices("0123456789abcdef", k=24)) for _ in range(60)]
    syllables = ["an", "ter", "lo", "mi", "sel", "ro", "kab", "qui", "vex", "zor", "dum", "fly", "wig", "hop", "jet", "cyn"]
    words = ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(9000)]
    words = [word.capitalize() if i % 3 == 0 else word for i, word in enumerate(words)]
    learned = [f"{' '.join(words[i * 150:i * 150 + 150])} {words[i]}/{words[i + 1]}-{2000 + i} token={h}" for i, h in enumerate(hexes)]
    keys = ["q7Rk/Zp2Xv9/Tb4Lw8s/Ny1Gd", "3F2B8C1D-9A4E-4C7B-B1D2-7E5F60A8C9D3", "Xk39vQz7Lw2pRt8sYb4n"]
    paths = ["miloter/selroan/anterlo-2024/rosello", "selmi-teran-loro-12-anmilo", "2024-01-02/2024-01-05"]
    texts = learned + [f"see {string} there" for string in keys + paths] + [f"miloter/selroan/{keys[2]}"]
    found = {r.doc_id: [texts[r.doc_id][s.begin:s.end] for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    assert [found[60 + i] for i in range(6)] == [[keys[0]], [keys[1]], [keys[2]], [], [], []]
    assert keys[2] in found[66][0]


def test_personal_data_and_disclosing_words(spark):
    texts = [f"note {i} {i * 7} Zorblatt called x.y@mail.example.com about item {'abcdefgh'[i]}" for i in range(6)]
    texts += ["We met Zorblatt, once", "at 10.0.0.255 or 10.0.0.256 +1 (555) 010-9999 4111 1111 1111 1111", None, ""]
    texts += [f"common filler text number {'abcdefgh'[i % 8]}" for i in range(200)]
    table = documents(spark, texts)
    found = find_personal_data(table, threshold=0.9, min_contexts=3)
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.begin:s.end]) for s in r.spans] for r in found.collect()}
    assert spans[6] == [("term", "Zorblatt")] and ("email", "x.y@mail.example.com") in spans[0]
    # The phone's digits and the card's run together, so neither has a valid length.
    assert spans[7] == [("ip", "10.0.0.255")]
    assert spans[8] == spans[9] == spans[10] == []
    clean = {r.doc_id: r.text for r in sanitised_texts(table, found).collect()}
    assert clean[6] == "We met [TERM], once"


def test_copies_hide_no_disclosing_words(spark):
    # Made-up notes: the name stands beside one address only, and one of the notes has many copies.
    texts = [f"{start} Zorblatt wrote from x.y@mail.example.com {end}" for start, end in
             [("yesterday", "again"), ("perhaps", "twice"), ("nobody saw that", "at noon")]]
    texts += [texts[0].replace(" ", " " * (1 + i % 3)) for i in range(40)]
    texts += [f"filler number {i} wrote again" for i in range(300)]
    found = find_personal_data(documents(spark, texts), threshold=0.9, min_contexts=3).collect()
    terms = {r.doc_id: [texts[r.doc_id][s.begin:s.end] for s in r.spans if s.kind == "term"] for r in found}
    assert all("Zorblatt" in terms[i] and "wrote" not in terms[i] for i in range(43))
    assert not any(terms[i] for i in range(43, 343))


def test_url_rules_and_model(spark):
    urls = [None, "no scheme", "https://A.Example.NET/en/1?x=1", "http://b.net/de/", "http://c.example.com/de/3",
            "ftp://example.org/fr/x#y", "http://example.com/en/1", "http://notnet/en/"]
    rules = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"),
             Rule("org/fr/", "allow"))
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(table, rules).collect()}
    assert [found[i].rule for i in range(8)] == [
        None, None, "example.net/en/", "net/", "example.com/de/", "org/fr/", None, None]
    assert (found[2].host, found[2].path, found[0].host, found[1].path) == ("a.example.net", "/en/1", "", "")
    assert {r.verdict for r in judge_urls(table.where("page_id in (0, 6)"), rules).collect()} == {"allow"}


def test_empty_tables(spark):
    none = documents(spark, [])
    assert similarity.similar_texts(none).count() == exact_copies(none).count() == judge_repetition(none).count() == 0
    assert mix_sources(none).count() == find_secrets(none).count() == find_personal_data(none).count() == 0
    assert identify_languages(none, F.lit(True)).count() == encode_documents(none, rank_file()).count() == 0


def test_rare_languages_are_learned(spark):
    common = [f"the house number {i} of the street is near the river" for i in range(900)]
    rare = [f"żółta łódź {i} płynie przez jezioro" for i in range(6)]
    table = documents(spark, common).unionByName(documents(spark, rare, lang="pl").withColumn("doc_id", F.col("doc_id") + 1000))
    found = {r.doc_id: r.lang_pred for r in identify_languages(table, F.lit(True), training_rows=60).collect()}
    assert all(found[1000 + i] == "pl" for i in range(6)) and found[0] == "en"


def test_results_do_not_depend_on_how_rows_are_dealt_out(spark):
    texts = ODD + [f"plain words and a path docs/guide/part{i} here" for i in range(60)]
    texts += [f"token = {hashlib.sha1(str(i).encode()).hexdigest()}" for i in range(30)]
    table = documents(spark, texts)
    results = [{r.doc_id: r.spans for r in find_secrets(table.repartition(n)).collect()} for n in (1, 9)]
    assert results[0] == results[1] and results[0][len(texts) - 1]
    languages = [{r.doc_id: r.lang_pred for r in identify_languages(table.repartition(n), F.lit(True)).collect()} for n in (1, 9)]
    assert languages[0] == languages[1]


def test_very_many_addresses_in_one_text(spark):
    text = " ".join(f"user{i}@example.com" for i in range(40_000))
    started = time.monotonic()
    spans = find_personal_data(documents(spark, [text])).first().spans
    assert len(spans) == 40_000 and text[spans[-1].begin:spans[-1].end] == "user39999@example.com"
    assert time.monotonic() - started < 60
