"""Corpus operators against brute force, exact round trips and held-out accuracy, on small texts made for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleet_spark.llm import (
    class_model, decontamination, language, licenses, mixing, ngram_join, repeats, sharding, token_files, vectors,
)
from fleet_spark.llm.license_rules import LICENSES

ODD = [None, "", " \n", "one", "é ü", "one two three four five", "x" * 5000]


def texts(n=60, words=60, seed=1):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(words)) for _ in range(n)]


def edited(text, places):
    words = text.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


def test_repeats_match_brute_force(documents):
    base = texts(6)
    all_texts = [*base, base[0], base[1][:150] + base[2][20:300], "ab" * 300, *ODD]
    got = {r.id: r for r in repeats.without_repeats(documents(all_texts)).collect()}
    coded, length, seen = [(t or "").encode() for t in all_texts], repeats.LENGTH, {}
    for t in coded:
        for p in range(len(t) - length + 1):
            seen[t[p : p + length]] = seen.get(t[p : p + length], 0) + 1
    for i, t in enumerate(coded):
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - length + 1):
            if seen[t[p : p + length]] > 1:
                gone[p : p + length] = True
        assert bytes(got[i].kept) == np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed) == (len(t), gone.sum())


@pytest.mark.parametrize("seed", range(5))
def test_repeats_stop_at_the_end_of_texts_with_shared_endings(seed):
    rng = random.Random(seed)
    endings = [bytes(rng.choices(b"abc", k=k)) for k in (20, 130, 260)]
    found = [bytes(rng.choices(b"abc", k=rng.randrange(150, 400))) + endings[i % 3] for i in range(40)]
    codes = np.concatenate([np.append(np.frombuffer(t, np.uint8).astype(np.int16) + 1, np.int16(0)) for t in found])
    seen = {}
    for t in found:
        for p in range(len(t) - 199):
            seen[t[p : p + 200]] = seen.get(t[p : p + 200], 0) + 1
    want = [p + 200 <= len(t) and seen[t[p : p + 200]] > 1 for t in found for p in range(len(t) + 1)]
    assert repeats.repeated_strings(codes).tolist() == want


def test_repeats_are_found_in_rows_without_a_key(documents):
    base = texts(4)
    all_texts = [base[0] + base[1], base[0] + base[2], base[3], base[3]]
    keyed = documents(all_texts)
    loose = keyed.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 1, F.col("doc_id")))
    want = sorted((r.n_removed, bytes(r.kept)) for r in repeats.without_repeats(keyed).collect())
    assert sorted((r.n_removed, bytes(r.kept)) for r in repeats.without_repeats(loose).collect()) == want and want[0][0] > 0


def test_near_duplicates_match_brute_force(documents):
    base = texts(20)
    chain = [edited(base[0], range(0, 3 * k, 3)) for k in range(6)]  # neighbours link, ends need not
    all_texts = [*base, *chain, edited(base[1], [30]), base[2], *ODD, *ODD]
    sets = []
    for t in all_texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[p : p + 5]) for p in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.id: (r.size, r.component) for r in ngram_join.near_duplicates(documents(all_texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = ngram_join.without_near_duplicates(documents(all_texts))
    assert {r.doc_id for r in kept.collect()} == set(root) and kept.columns == documents([]).columns


def test_one_of_each_group_stays_when_keys_repeat_or_are_null(documents):
    base = texts(3)
    df = documents([base[0], base[0], base[1], base[1], base[2], base[2], None, None])
    df = df.withColumn("doc_id", F.expr("CASE WHEN doc_id < 2 THEN 0 WHEN doc_id IN (3, 7) THEN 3 END"))
    kept = [(r.doc_id, r.text) for r in ngram_join.without_near_duplicates(df).collect()]
    assert sorted(kept, key=str) == sorted([(0, base[0]), (3, base[1]), (None, base[2]), (None, None), (3, None)], key=str)


def test_count_tree_finds_every_similar_set():
    rng = np.random.default_rng(3)
    points = rng.poisson(2, (500, 16))
    tree = ngram_join.CountTree(points)
    for q in points[:20]:
        bound = np.minimum(points, q).sum(axis=1)
        assert set(tree.search(q, 75)) == set(np.flatnonzero(175 * bound >= 75 * (points.sum(axis=1) + q.sum())))


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randrange(1, 90)), f"s{i % 4}" if i % 9 else None) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed, size = mixing.mix(df), mixing.word_count("text")
    taken = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(size)).collect()}
    own = {r[0]: r[1] for r in df.groupBy("source").agg(F.sum(size)).collect()}
    assert abs(sum(taken.values()) - 1.5 * sum(own.values())) < 90 * len(own)
    weights = {"s0": 3, "s1": 1, "s2": 2, "s3": 3, None: 1}
    free = [s for s in own if taken[s] < 2 * own[s] - 90]
    level = [taken[s] / weights[s] for s in free]
    assert max(level) - min(level) < 180
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert mixing.mix(df.limit(0)).count() == 0


def test_windows_of_the_benchmark_are_found_whole_and_in_blocks(documents, spark):
    passages = texts(5, 20, seed=9)
    benchmark = spark.createDataFrame([*enumerate(passages), (7, "tiny item"), (8, None), (9, "")], "item_id long, text string")
    body = texts(4, 100, seed=10)
    all_texts = [body[0] + " " + passages[0], body[1] + " " + " ".join(passages[1].split()[:12]), "A Tiny, item!", *ODD]
    want = {0: (120, 20, ["0"]), 1: (112, 0, []), 2: (3, 2, ["7"])}
    for block in (1 << 20, 60):
        found = decontamination.benchmark_matches(documents(all_texts), benchmark, block=block)
        got = {r.row.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
        assert {i: got[i] for i in want} == want and all(got[i][1] == 0 for i in range(3, len(all_texts)))
    assert decontamination.decontaminated(documents(all_texts), benchmark).count() == len(all_texts) - 2


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    near = base[:15] + rng.normal(scale=0.05, size=(15, 16))
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate([*base, *near, *base[:5]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf")] * 16]
    rows += [(100 + i, v, 1) for i, v in enumerate(odd)] + [(200, rows[0][1], 2), (201, rows[0][1], None)]
    got = {r.id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([r[1] for r in rows[:60]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.93).sum(axis=1) - 1
    assert [got[i].n_links for i in range(60)] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].component == i and got[i].kept for i in (*range(100, 106), 200, 201))


def test_new_capacity_only_receives(spark):
    tree = sharding.even_tree(16)
    larger = sharding.grown(sharding.grown(tree))
    df = spark.range(20000).select(*[sharding.shard_of(F.col("id"), t).alias(n) for n, t in zip("abc", (tree, sharding.grown(tree), larger))])
    assert df.where("a != b and b != 16 or b != c and c != 17").isEmpty()
    counts = [r[1] for r in df.groupBy("a").count().collect()]
    assert len(counts) == 16 and max(counts) < 1.2 * min(counts)


def test_slots_have_no_gaps(documents):
    placed = sharding.shard_documents(documents(texts(50, 3) + ODD))
    for r in placed.groupBy("shard").agg(F.collect_set("slot").alias("slots"), F.count("*").alias("n")).collect():
        assert sorted(r.slots) == list(range(r.n))


def test_class_model_beats_single_words(documents):
    rng = random.Random(6)
    langs = [[f"{p}{k}" for k in range(40)] for p in "ab"]
    df = documents([" ".join(rng.choices(langs[i % 2], k=50)) for i in range(120)])
    model = class_model.fit(df.where("doc_id < 100"))
    scores = class_model.scored(df.where("doc_id >= 100"), model).agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1] + 100
    odd = class_model.scored(documents(ODD), model).collect()
    assert [r.n_tokens for r in sorted(odd, key=lambda r: r.row.doc_id)] == [1, 1, 1, 2, 3, 6, 2]
    assert class_model.scored(documents(ODD), class_model.fit(documents([]))).count() == len(ODD)


def test_class_model_scores_follow_from_its_classes_and_counts(documents):
    rng = random.Random(8)
    train = [" ".join(rng.choices([f"{p}{k}" for k in range(30)], range(1, 31), k=40)) for p in "abc" for _ in range(15)] + ["Once ONLY", None]
    held = [*train[:3], "once a1 never b2", "never never", ""]
    model = class_model.fit(documents(train), classes=4, types=10, sent_words=40)
    lexicon, others = model.lexicon, {r.word: r for r in model.others.collect()}
    words = lambda t: [*(t or "").lower().split(), None]
    hashed = {}
    for w in {w for t in train + held for w in words(t)}:
        data = np.frombuffer((w or "").encode(), np.uint8)
        hashes, endings, _ = class_model.tokens(data, np.array([0, len(data)]))
        hashed[w] = hashes[0], endings[0]
    count = Counter(w for t in train for w in words(t))
    assert 10 < len(lexicon.words) < len(count) and len(others) + len(lexicon.words) == len(count)

    def classes(w):
        place, known, seen_as = (x[0] for x in lexicon.of(*(np.array([x]) for x in hashed[w])))
        row = others.get(int(class_model.rare(np.array([hashed[w][0]]))[0]))
        assert (row.n if row else lexicon.counts[place] if known else 0) == count[w]
        return seen_as, row["class"] if row else seen_as

    pairs, members = np.zeros((4, 4)), Counter(classes(w)[1] for w in count)
    for t in train:
        for a, b in zip([None, *words(t)], words(t)):
            pairs[classes(a)[0], classes(b)[1]] += 1

    def score(text):
        total = 0
        for a, b in zip([None, *words(text)], words(text)):
            before, now = classes(a)[0], classes(b)[1]
            chance = (pairs[before, now] + 0.1) / (pairs[before].sum() + 0.4)
            total += np.log10(chance * (count[b] + 0.1) / (pairs[:, now].sum() + 0.1 * (members[now] + 1)))
        return total

    got = {r.row.doc_id: r for r in class_model.scored(documents(held), model).collect()}
    assert [got[i].score for i in range(len(held))] == pytest.approx([score(t) for t in held])
    assert [got[i].n_known for i in range(len(held))] == [sum(count[w] > 0 for w in words(t)) for t in held]


def test_rare_words_join_the_class_of_their_neighbours():
    rng = np.random.default_rng(1)
    table = rng.integers(50, 500, (5, 5)).astype(float)
    weight = lambda x: (x * np.log(np.maximum(x, 1.0))).sum()
    found, old = rng.integers(0, 4, (40, 10)).astype(float), rng.integers(0, 5, 40)
    for row, was, new in zip(found, old, class_model.best_classes(found, old, table)):
        gains = []
        for c in range(5):
            into, out = table.copy(), table.copy()
            for t, k, sign in ((into, was, -1), (into, c, 1)):
                t[:, k] += sign * row[:5]
            for t, k, sign in ((out, was, -1), (out, c, 1)):
                t[k] += sign * row[5:]
            gains.append(weight(into) - weight(into.sum(axis=0)) + weight(out) - weight(out.sum(axis=1)))
        assert gains[new] == pytest.approx(max(gains))


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, bits, 0, 1001) == ids).all() and (token_files.unpack(packed, bits, 333, 5) == ids[333:338]).all()


def test_words_encode_like_whole_texts():
    from tokenizers import Tokenizer

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
            model = f.read()
        samples = ["", " ", "a  b", " a b ", "it's  12 é\n\n x\t y \x1c z", "tab\tbed <|endoftext|> end", "  a　 b", *texts(3)]
        ids, counts = token_files.Encoder(model, 2)(samples)
        whole = Tokenizer.from_str(model)
        want = [[*whole.encode(s, add_special_tokens=False).ids, 2] for s in samples]
        assert ids.tolist() == sum(want, []) and counts.tolist() == [len(w) for w in want]


def test_pieces_of_odd_texts_encode_like_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read(), 2)
    parts = [*" \n\t\r\x00\x1c\x7f\x85\xa0\u2003\u3000aBlé漢😀9.,!'<>|$", " ", " ", "'s", "th", "\n\n", "<|endoftext|>"]
    rng = random.Random(1)
    samples = [None, *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000))]
    ids, counts = encoder(pa.array(samples))
    want = [[*e.ids, 2] for e in encoder.tokenizer.encode_batch([s or "" for s in samples], add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_licenses_by_phrase_and_signature(documents):
    found = licenses.scanned(documents(["See the MIT license, then CC BY-NC 4.0.", "SPDX-License-Identifier: Apache-2.0", "mit licenses", *ODD]))
    got = {r.row.doc_id: r for r in found.collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (2, 2, 5, ["cc-by", "cc-by-nc", "mit"])
    assert (got[1].n_base, got[1].labels, got[1].score) == (0, ["apache-2.0"], 1.0)
    assert all(got[i].labels == [] and got[i].score == 0 for i in range(2, 10))


LINKS = """
agpl-3.0 https://www.gnu.org/licenses/agpl-3.0.html
gpl-2.0 https://www.gnu.org/licenses/old-licenses/gpl-2.0.html
gpl-3.0 https://www.gnu.org/licenses/gpl-3.0.html
lgpl-2.1 https://www.gnu.org/licenses/old-licenses/lgpl-2.1.html
lgpl-3.0 https://www.gnu.org/licenses/lgpl-3.0.html
gfdl https://www.gnu.org/licenses/fdl-1.3.html
apache-1.1 https://www.apache.org/licenses/LICENSE-1.1
apache-2.0 http://www.apache.org/licenses/LICENSE-2.0.txt
mit-0 https://opensource.org/license/mit-0
mit https://opensource.org/licenses/MIT
bsd-2-clause https://opensource.org/licenses/BSD-2-Clause
bsd-3-clause https://opensource.org/licenses/BSD-3-Clause
bsd-4-clause https://spdx.org/licenses/BSD-4-Clause.html
isc https://opensource.org/licenses/ISC
mpl-1.1 https://www.mozilla.org/MPL/MPL-1.1.html
mpl-2.0 https://mozilla.org/MPL/2.0/
epl-1.0 https://www.eclipse.org/legal/epl-v10.html
epl-2.0 https://www.eclipse.org/legal/epl-2.0/
edl-1.0 https://www.eclipse.org/org/documents/edl-v10.php
cddl-1.0 https://opensource.org/licenses/CDDL-1.0
cpl-1.0 https://opensource.org/licenses/CPL-1.0
eupl-1.2 https://joinup.ec.europa.eu/collection/eupl/eupl-text-eupl-12
artistic-1.0 https://opensource.org/licenses/artistic-license-1.0
artistic-2.0 https://opensource.org/licenses/artistic-license-2.0
zlib https://opensource.org/licenses/Zlib
libpng http://www.libpng.org/pub/png/src/libpng-LICENSE.txt
boost https://www.boost.org/LICENSE_1_0.txt
unlicense https://unlicense.org/
wtfpl http://www.wtfpl.net/about/
0bsd https://opensource.org/licenses/0BSD
postgresql https://www.postgresql.org/about/licence/
python https://docs.python.org/3/license.html
php https://www.php.net/license/3_01.txt
ruby https://www.ruby-lang.org/en/about/license.txt
openssl https://www.openssl.org/source/license.html
ofl-1.1 https://scripts.sil.org/OFL
odbl https://opendatacommons.org/licenses/odbl/1-0/
odc-by https://opendatacommons.org/licenses/by/1-0/
pddl https://opendatacommons.org/licenses/pddl/1-0/
ms-pl https://opensource.org/licenses/MS-PL
ms-rl https://opensource.org/licenses/MS-RL
sspl https://www.mongodb.com/licensing/server-side-public-license
busl https://mariadb.com/bsl11/
elastic https://www.elastic.co/licensing/elastic-license
cecill http://www.cecill.info/licences/Licence_CeCILL_V2.1-en.html
upl https://opensource.org/licenses/UPL
afl-3.0 https://opensource.org/licenses/AFL-3.0
osl-3.0 https://opensource.org/licenses/OSL-3.0
ncsa https://opensource.org/licenses/NCSA
cc0 https://creativecommons.org/publicdomain/zero/1.0/
cc-by-nc-nd https://creativecommons.org/licenses/by-nc-nd/4.0/
cc-by-nc-sa https://creativecommons.org/licenses/by-nc-sa/4.0/
cc-by-nc https://creativecommons.org/licenses/by-nc/4.0/
cc-by-nd https://creativecommons.org/licenses/by-nd/4.0/
cc-by-sa https://creativecommons.org/licenses/by-sa/3.0/
cc-by https://creativecommons.org/licenses/by/4.0/
public-domain https://creativecommons.org/publicdomain/mark/1.0/
proprietary https://www.example.com/legal/eula.html
"""


def test_every_license_is_known_by_its_link(documents):
    named = [line.split() for line in LINKS.strip().splitlines()]
    assert [label for label, _ in named] == [line.split(" | ")[0] for line in LICENSES.strip().splitlines()]
    found = licenses.scanned(documents([f"Terms: {link}" for _, link in named])).collect()
    addressed = {r.row.doc_id: {d.label for d in r.found if d.priority == 2} for r in found}
    assert addressed == {i: {label} for i, (label, _) in enumerate(named)}


def test_every_license_of_a_tag_is_found(documents):
    tags = {
        "Apache-2.0 OR MIT": ["apache-2.0", "mit"],
        "(GPL-2.0-only WITH Classpath-exception-2.0) AND (ISC OR Zlib)": ["gpl-2.0", "isc", "zlib"],
        "MIT-0": ["mit-0"],
        "LicenseRef-MIT": [],
        "Unknown-1.0\nOR MIT": [],
    }
    found = licenses.scanned(documents([f"// SPDX-License-Identifier: {tag}" for tag in tags])).collect()
    assert {r.row.doc_id: r.labels for r in found} == dict(enumerate(tags.values()))


def test_wrapped_license_texts_are_found(documents):
    bsd = "Neither the name of the copyright\nholder nor the\n  names of its contributors may be used to endorse products."
    found = licenses.scanned(documents([bsd, "This work may\nnot be copied."])).collect()
    assert {r.row.doc_id: r.labels for r in found} == {0: ["bsd-3-clause"], 1: ["proprietary"]}


def test_language_of_held_out_texts(spark, data_root):
    report = language.language_report(spark, f"{data_root}/sf0.001")
    truth = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "lang")
    held = report.where("held_out and lang_pred != 'und'").join(truth.where("lang is not null"), "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9


def test_texts_without_letters_have_no_language(documents):
    model = language.fit(documents(texts(10)))
    got = {r.row.doc_id: r.language for r in language.predicted(documents(["12 !?", *ODD]), model).collect()}
    assert [got[i] for i in range(5)] == ["und", "und", "und", "und", "en"]
