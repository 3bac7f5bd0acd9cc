"""The corpus operators against brute force, on small tables made up for the tests, odd rows included."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epiframe.llm import jobs
from epiframe.llm.archive_audit import audit_replica, warc_records
from epiframe.llm.components import connected_components
from epiframe.llm.decontamination import find_contained_items
from epiframe.llm.language_model import score_texts
from epiframe.llm.licenses import TEMPLATES, find_license_notices, match_notices
from epiframe.llm.near_duplicates import near_duplicates
from epiframe.llm.packing import best_fit, local_search, pack_documents
from epiframe.llm.sharding import shard_documents
from epiframe.llm.similar_vectors import similar_vectors
from epiframe.llm.tokens import Encoder, read_vocabulary
from epiframe.llm.toxicity import train, worst_windows
from epiframe.llm.url_rules import judge_urls
from epiframe.sources.scratch import ScratchTables

SCHEMA = "doc_id long, text string, lang string, source string, id long, key string"


def words(text):
    return (text or "").encode().lower().split()


def shingles(text, k):
    w = words(text)
    return {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    out = [None, "", " \n", "One", "one ", "x" * 70_000 + " end"]
    for _ in range(25):
        base = [pick.choice(vocabulary) for _ in range(pick.randint(3, 120))]
        out.append(" ".join(base))
        for edits in range(pick.randint(0, 4)):
            copy = list(base)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", f"s{k % 3}", k, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[7], rows[7], (None, texts[8], None, None, 1, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k + 1, k) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), ScratchTables(spark, "test"))
    want = {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)}
    assert {r["node"]: r["component_id"] for r in found.collect() if r["node"] != r["component_id"]} == want


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_equal_brute_force(docs, none, texts, k):
    sets = {i: shingles(t, k) for i, t in enumerate(texts)}

    def linked(a, b):
        both = len(sets[a] & sets[b])
        return both > 0 and 100 * both >= 80 * len(sets[a] | sets[b])

    want = smallest_reachable(list(sets), linked)
    found = near_duplicates(docs, shingle_words=k).collect()
    assert len(found) == len(texts) + 3
    for r in found:
        if r["doc_id"] is None:
            assert r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), want[r["doc_id"]])
    assert near_duplicates(none).count() == 0


def test_contained_items_equal_brute_force(spark, docs, none, texts):
    long = " ".join(f"v{k}" for k in range(3_000))
    items = [(k, " ".join(words(t)[2:40][j].decode() for j in range(len(words(t)[2:40])))) for k, t in enumerate(texts)] + [(900, None), (901, "v7 v8 v9 v10 v11 v12 v13 v14")]
    table = spark.createDataFrame(items, "item_id long, text string")
    all_docs = docs.unionByName(spark.createDataFrame([(500, long, "en", "s", 0, "")], SCHEMA))
    found = {(r["doc_id"], r["item_id"]) for r in find_contained_items(all_docs, table).collect()}
    wanted = {
        (d, i)
        for d, t in [*enumerate(texts), (500, long)]
        for i, item in items
        if (s := shingles(item, 5)) and 100 * len(s & shingles(t, 5)) >= 80 * len(s)
    }
    assert found == wanted
    assert find_contained_items(none, table).count() == find_contained_items(docs, table.limit(0)).count() == 0


def test_token_ids_equal_the_tokenizer_library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(5)
    odd = ["".join(pick.choice(["a", "B", " ", "\n", "\x85", "'s", "é", "12", ".", "<|endoftext|>"]) for _ in range(12)) for _ in range(500)]
    encoder = Encoder(read_vocabulary())
    assert [encoder.encode(t).tolist() for t in odd] == [e.ids for e in tokenizer.encode_batch(odd, add_special_tokens=False)]


def test_local_search_empties_a_bin():
    lengths = np.array([6, 6, 4, 3, 1])
    found = local_search([[0, 3], [1, 4], [2]], lengths, 10)
    assert len(found) == 2 and sorted(i for b in found for i in b) == list(range(5))
    assert [sum(lengths[i] for i in b) for b in best_fit(lengths, 10)] == [10, 10]


def test_packed_pieces_give_back_every_document(docs, none, texts):
    encoder = Encoder(read_vocabulary())
    rows = pack_documents(docs, capacity=64, with_ids=True).toPandas()
    for i, t in enumerate(texts):
        own = rows[rows["doc_id"] == i].sort_values(["piece", "sequence_id"])
        once = own.drop_duplicates("piece")
        ids = np.frombuffer(b"".join(once["ids"]), "<u4")
        assert ids.tolist() == [*encoder.encode(t or "").tolist(), 2]
        assert all(zlib.crc32(b) == c for b, c in zip(once["ids"], once["ids_crc32"])) and (once["length"][1:] == 64).all()
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["length"].sum() <= 64 and (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
    assert pack_documents(none).count() == 0


def test_shards_are_even_and_without_gaps(docs, none, spark):
    many = spark.range(3_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(F.repeat(F.lit("ab "), (F.col("id") % 50).cast("int"))).alias("text"))
    rows = shard_documents(many, {"length": F.length("text")}, shards=6).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 3_000 and len(sizes) == 6 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert shard_documents(docs, {"length": F.length("text")}, shards=4).count() == docs.count()
    assert shard_documents(none, {"length": F.length("text")}, shards=4).count() == 0


def test_vector_links_equal_brute_force(spark):
    random_ = np.random.default_rng(1)
    rows = []
    for _ in range(40):
        base = random_.normal(size=16)
        rows += [base + random_.normal(size=16) * e for e in (0, 0.1, 0.25, 0.35)]
    rows += [rows[0]] * 30 + [rows[0] * 2, np.zeros(16), np.full(16, np.nan)]
    units = np.nan_to_num([v / (np.linalg.norm(v) or 1) for v in rows])
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(len(rows)), lambda a, b: near[a, b])
    table = [(i, v.tolist()) for i, v in enumerate(rows)] + [(None, rows[0].tolist()), (999, None), (998, [1.0, None])]
    for r in similar_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect():
        i = r["vec_id"]
        assert (r["n_links"], r["component_id"]) == ((near[i].sum(), want[i]) if i is not None and i < len(rows) else (0, i))


def test_toxicity_finds_unseen_misspellings():
    pick = random.Random(2)
    plain = ["".join(pick.choice("aeioulnrst") for _ in range(5)) for _ in range(300)]
    rude = ["grumblo", "snarfik"]  # insults made up for the test
    texts = [" ".join([*pick.choices(plain, k=60), *(pick.choices(rude, k=2) if k % 3 == 0 else []), *pick.choices(plain, k=60)]) for k in range(400)]
    model = train([t.encode() for t in texts], np.arange(400) % 3 == 0)
    new = [" ".join([*pick.choices(plain, k=90), *extra]).encode() for extra in (["grumbloo"], ["snarffik"], [], [])]
    score = model.probability(worst_windows([*new, b"", b"  "], model.weights))
    assert (score[:2] > 0.5).all() and (score[2:] < 0.5).all()


def test_base_scores_equal_word_counts(docs, texts):
    found = score_texts(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), F.col("doc_id") % 2 == 0, context=F.col("lang")).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 2 == 0 for w in [*words(t), None])
    n, v = sum(counts.values()), len(counts)
    for r in found:
        tokens = [*words(texts[r["doc_id"]]), None]
        base = sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert np.isclose(r["base_score"], base) and r["score"] < 0


def test_word_order_changes_a_score(spark):
    rows = [(k, "red fox runs over green hills") for k in range(20)] + [(20, "red fox runs over green hills"), (21, "hills fox green over runs red")]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 20).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert score[20] > score[21] + 3


def test_stated_url_rules_come_first(spark):
    urls = ["http://A.example.COM/en/1", "http://www.example.com/en/1", "http://x.com/en/1", "https://a.net/es/?q", "https://a.net/de/", "https://a.net", None, "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, bad boolean")
    rules = [r["rule"] for r in judge_urls(pages, labels, jobs.URL_RULES).orderBy("page_id").collect()]
    assert rules == ["example.com/en/", "www.example.com/en/", "com/", "net/es/", None, None, None, None]


def test_pages_are_judged_by_the_documents_they_show(spark, tmp_path):
    hosts = [(k, f"https://{'pills' if k % 4 == 0 else 'news'}.org/en/{5_000 + k}{'.html' if k % 3 else '/?a=1'}") for k in range(200)]
    spark.createDataFrame(hosts, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(5_000 + k, int(k % 4 > 0), 0) for k in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.page_verdicts(spark, str(tmp_path)).collect()
    assert {(r["host"], r["verdict"]) for r in found} == {("pills.org", "block"), ("news.org", "allow")}


def test_four_tokens_that_only_together_are_bad_block(spark):
    paths = ["a.b/c/d", "a.b/c", "a.b/d", "a/c/d", "b/c/d"]
    pages = [(k, f"http://{paths[k % 5]}/{k}") for k in range(200)]
    labels = spark.createDataFrame([(k, k % 5 == 0) for k in range(150)], "page_id long, bad boolean")
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), labels, {}).collect()
    assert all(r["verdict"] == ("allow" if r["page_id"] % 5 else "block") for r in found)


def test_license_notices_name_license_and_differences(spark):
    lines = ["Some prose\nReleased under the MIT License.\nmore", "Licensed under the Apache License, Version 2.0.", "a license to kill", None, ""]
    found = find_license_notices(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["start"], r["license"], r["missing"]) for r in found] == [(0, 11, "MIT", []), (1, 0, "Apache-2.0", [])]


def test_wrapped_and_neighbouring_license_notices_are_all_found():
    wrapped = "# This work is licensed under the GNU General Public\n# License, version 3.\n"
    assert [(n.license, n.start) for n in match_notices(wrapped)] == [("GPL-3.0", 2)]
    dual = "Released under the MIT License. Licensed under the Apache License, Version 2.0. Released under the MIT License."
    assert [(n.license, n.start) for n in match_notices(dual)] == [("MIT", 0), ("Apache-2.0", 32), ("MIT", 80)]


def test_reserved_rights_and_standard_headers_are_notices():
    texts = {
        "Copyright 2020 A. Nobody. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files "
        '(the "Software"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do "
        "so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or "
        "substantial portions of the Software.": "MIT",
        " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as "
        "published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.": "GPL-3.0",
    }
    assert [[n.license for n in match_notices(t)] for t in texts] == [[license_] for license_ in texts.values()]


def test_similar_licenses_are_told_apart():
    bsd = TEMPLATES["BSD-2-Clause"][0]
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as " \
        "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        bsd: ["BSD-2-Clause"],
        TEMPLATES["BSD-3-Clause"][0]: ["BSD-3-Clause"],
        "Redistribution and use in source and binary forms, with or without modification, are permitted.": ["BSD"],
        "GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        header.format("Affero", 3): ["AGPL-3.0"],
        header.format("Lesser", "2.1"): ["LGPL-2.1"],
        header.format("", 2): ["GPL-2.0"],
        "# SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "License: MIT": ["MIT"],
        "a license of MIT Press": [],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "a license to use GNU make": [],
    }
    assert {t: [n.license for n in match_notices(t)] for t in texts} == texts


def test_notices_of_odd_rows(spark):
    line = "Released under the MIT License."
    rows = [(1, line, "clash"), (1, line, "clash"), (None, line, ""), (2, "word " * 50_000 + line, ""), (3, None, ""), (4, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = [(r["doc_id"], r["start"], r["license"]) for r in find_license_notices(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, 0, "MIT"), (1, 0, "MIT"), (None, 0, "MIT"), (2, 250_000, "MIT")], key=str)
    assert find_license_notices(docs.limit(0)).count() == 0


def test_audit_names_exactly_the_damaged_records(spark):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("http://a").alias("url"), F.repeat(F.lit("x"), (F.col("id") * 7).cast("int")).alias("html"))
    records = warc_records(pages)
    hurt = records.where("page_id != 9").withColumn("record", F.when(F.col("page_id") == 300, F.lit(b"?")).otherwise(F.col("record")))
    at = {r["page_id"]: r["offset"] for r in records.where("page_id IN (9, 300)").collect()}
    assert {(r["offset"], r["problem"]) for r in audit_replica(records, hurt).collect()} == {(at[9], "missing"), (at[300], "changed")}
    assert audit_replica(records, records).count() == 0


def test_audit_of_odd_records(spark):
    pages = [(1, None, None, "clash"), (1, None, None, "clash"), (None, "u", "x", ""), (2, "u", "x" * 200_000, ""), (2, "u", "y", "")]
    records = warc_records(spark.createDataFrame(pages, "page_id long, url string, html string, digest_of string"))
    assert records.count() == 5 and records.select("offset").distinct().count() == 5
    none = records.limit(0)
    assert audit_replica(none, none).count() == 0
    assert {r["problem"] for r in audit_replica(records, none).collect()} == {"missing"}
    assert [r["problem"] for r in audit_replica(none, records).collect()] == ["added"] * 5
    digests = records.select("file", "offset", F.sha2("record", 256).alias("digest"))
    assert audit_replica(records, digests).count() == 0


def test_pipeline_tells_rows_apart_that_share_or_lack_an_id(spark, data_root):
    folder = f"{data_root}/sf0.001"
    leak = jobs.read_corpus_table(spark, folder, "benchmark").first()["text"]
    one, two, three = (" ".join(f"{c}{k}" for k in range(40)) for c in "abc")
    rows = [(1, one), (2, one), (2, two), (2, three), (None, one), (None, leak), (3, leak), (3, "clean words only")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert {tuple(r) for r in kept.collect()} == {(1, one), (2, two), (2, three), (3, leak), (3, "clean words only")}
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert sorted(map(str, clean.collect())) == sorted(str(r) for r in docs.collect() if r["text"] != leak)


def test_pipeline_keeps_clean_documents_and_drops_copies(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = jobs.read_corpus_table(spark, folder, "documents")
    kept = corpus_pipeline.drop_near_copies(spark, docs.union(docs.limit(3)), folder)
    assert kept.columns == docs.columns and kept.count() == kept.select("doc_id").distinct().count()
    assert corpus_pipeline.run(spark, folder).count() > 0
