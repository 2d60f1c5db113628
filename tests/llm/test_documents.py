"""Document operators against brute-force results on small, odd rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import addressable_codes as dac
from tessera.llm import decontamination, exact_dedup, mixing, quality_classifier, simhash_dedup, token_counts, token_files
from tessera.session import new_work_dir

SCHEMA = "doc_id bigint, text string, keep_id string, text_key int, component_id int"
TEXTS = [None, "", " ", "Abc d", "aBC D", "abc d", "ABC É", "abc é", "abc É", "a  b\tc\n d ", "x" * 70_000,
         "it's <|endoftext|> 12½ ΑΣ ΑΣ.", "▁a▁▁b ", "\x1c a\xa0b　c", "日本語 テスト 😀", "one two three four five six " * 50]


def table(spark, texts):
    """Rows with a missing and a repeated id, and columns whose names the operators use themselves."""
    ids = [None, *range(10, 10 + len(texts) - 1)]
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in zip(ids, texts)] + [(10, texts[1], "y", 3, 4)], SCHEMA)


def bag(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates_keep_the_largest_id(spark):
    docs = table(spark, TEXTS)
    rows = docs.collect()
    groups = {}
    for r in rows:
        groups.setdefault(lower(r.text), []).append(r.doc_id)
    expected = []
    for r in rows:
        ids = groups[lower(r.text)]
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(lower(r.text).encode()).hexdigest()
        expected.append((r.doc_id, keep, len(ids), keep is None or r.doc_id == keep, digest))
    found = exact_dedup.exact_duplicates(docs, salts=3)
    assert [(*r[:3], bool(r[3]), r[4]) for r in sorted(found.collect(), key=repr)] == sorted(expected, key=repr)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def brute_fingerprint(text, shingle):
    import xxhash

    words = lower(text).encode().split()
    runs = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    random.seed(3)
    base = [" ".join(random.choices("red green blue cyan pink grey".split(), k=60)) for _ in range(12)]
    edited = [t.replace("red", "rot", 1) for t in base for _ in range(2)]
    docs = table(spark, TEXTS + base + edited)
    rows = docs.collect()
    prints = [brute_fingerprint(r.text, 3) for r in rows]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min(label[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2)
                 for i in range(len(rows))]
    lowest = {}
    for l, r in zip(label, rows):
        if r.doc_id is not None:
            lowest[l] = min(lowest.get(l, r.doc_id), r.doc_id)
    expected = sorted(repr((r.doc_id, f"{p:016x}", lowest.get(l))) for r, p, l in zip(rows, prints, label))
    assert bag(simhash_dedup.near_duplicates(docs)) == expected
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_trie_join_splits_large_nodes_and_long_chains(spark):
    step = np.array([sum(1 << b for b in range(n)) for n in range(64)], np.uint64)  # a chain of one-bit links
    random = np.random.default_rng(5)
    values = np.unique(np.concatenate([step, random.integers(0, 2**63, 300, np.uint64)]))
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    links = simhash_dedup.links_within(df, 2, pair_rows=20)
    found = {r.node: r.component for r in simhash_dedup.connected_components(links).collect()}
    assert found == {int(v): int(step.view(np.int64).min()) for v in step.view(np.int64)}


def test_addressable_codes_give_every_id():
    random = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 513, 3000):
        for top in (2, 50_000, 2**32):
            ids = random.integers(0, top, n, np.uint64).astype(np.uint32)
            codes = dac.Codes(dac.encode(ids))
            assert codes.all().tolist() == ids.tolist() == [codes[i] for i in range(n)]


def test_word_table_stays_small():
    """A corpus has words without end, but a worker has only so much memory."""
    words = token_files.WordIds(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))
    texts = [" ".join(f"w{i:x},{i}" for i in range(at, at + 30)) for at in range(0, 600_000, 30)]
    most = 0
    for text, ids in zip(texts, words.encode(pa.array(texts))):
        most = max(most, len(words) + len(words.parts))
    assert ids.tolist() == words.of_text(text).tolist()
    assert most < 450_000


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(file)
    docs = table(spark, TEXTS)
    path = new_work_dir(spark, "test-tokens")
    token_files.write_token_files(docs, path, file, 2)
    ids, expected = [], []
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "")):
        own = [*whole.encode(r.text or "", add_special_tokens=False).ids, 2]
        expected.append((r.doc_id, len(ids), len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        ids += own
    assert bag(token_files.read_token_files(spark, path)) == sorted(map(repr, expected))
    assert [token_files.token_at(spark, path, i) for i in (0, len(ids) // 2, len(ids))] == [ids[0], ids[len(ids) // 2], None]


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_proto=Path(file).read_bytes())
    docs = table(spark, TEXTS)
    expected = [(r.doc_id, len((r.text or "").encode()), n := len(whole.encode(r.text or "")), n > 100)
                for r in docs.collect()]
    assert bag(token_counts.count_tokens(docs, file, limit=100)) == sorted(map(repr, expected))
    assert token_counts.count_tokens(docs.limit(0), file).count() == 0


def test_edits_equal_the_distance_matrix():
    random.seed(1)
    for _ in range(500):
        item = random.choices(range(1, 5), k=random.randint(1, 12))
        text = random.choices(range(5), k=random.randint(0, 15))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.edits(item, text)[0] == min(row)


def test_leaks_are_found_with_changed_words_and_only_those(spark):
    random.seed(8)
    word = lambda: "".join(random.choices("abcdefghij", k=6))
    items = [[word() for _ in range(random.randint(10, 40))] for _ in range(60)]
    docs, planted = [], set()
    for i, item in enumerate(items):
        changed = list(item)
        for _ in range(len(item) // 5):
            changed[random.randrange(len(item))] = word()
        docs.append((i, " ".join([word() for _ in range(50)] + changed + [word() for _ in range(20)]).upper()))
        docs.append((100 + i, " ".join(item) + "."))
        docs.append((200 + i, " ".join(item[:len(item) // 2])))
        planted |= {(i, i), (100 + i, i)}
    docs += [(None, "a"), (900, None), (901, "")]
    bench = [(i, " ".join(t)) for i, t in enumerate(items)] + [(77, None), (None, "x y z a b c"), (78, "a"), (0, " ".join(items[0]))]
    docs, bench = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(bench, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    found.remove((None, 78))
    assert found <= planted and len(found) >= 0.97 * len(planted)
    assert {p for p in planted if p[0] >= 100} <= found
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def plain_leaks(docs, items):
    """Every document and item whose words differ by a fifth at most from some part of the document."""
    cut = lambda t: decontamination.WORD.findall((t or "").lower())
    numbers = {}
    numbered = lambda t: [numbers.setdefault(w, len(numbers) + 1) for w in cut(t)]
    return {(d, i) for d, text in docs for i, item in items if cut(item)
            and decontamination.edits(numbered(item), numbered(text))[0] <= len(cut(item)) // 5}


def test_short_items_and_scripts_without_spaces_are_searched(spark):
    random.seed(2)
    words = "ab cd ef gh ij kl mn op qr st uv wx".split()
    docs = [(i, " ".join(random.choices(words, k=random.randint(0, 30)))) for i in range(60)]
    docs += [(100, "昨日は天気が良かったので散歩しました。"), (101, "昨日の天気は"), (102, "ab " * 50_000 + "rare"), (103, None)]
    items = [(i, " ".join(random.choices(words, k=i % 5 + 1))) for i in range(20)]
    items += [(50, "天気が良かったので散歩"), (51, "天気が悪かったので散歩"), (52, "Rare!"), (53, "?!"), (54, "")]
    found = decontamination.find_leaks(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, item_id int, edits string"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, doc_id int")).collect()
    found, expected = {(r.doc_id, r.item_id) for r in found}, plain_leaks(docs, items)
    exact = {(d, i) for d, i in expected if len(decontamination.WORD.findall(dict(items)[i])) < 5}
    assert found <= expected and exact <= found and len(found) >= 0.9 * len(expected)
    assert {(100, 50), (100, 51), (102, 52)} <= found


def test_quality_is_learned_from_other_rows(spark):
    random.seed(4)
    word = lambda: "".join(random.choices("aeinrst", k=random.randint(2, 7)))
    good = lambda: " ".join(word() for _ in range(60))
    bad = lambda: " ".join([word()] * 60)
    rows = [(i, good() if i % 2 else bad()) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None), (9001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(5, None), (None, 1)], "doc_id bigint, quality int")
    scores = quality_classifier.score_quality(docs, labels).collect()
    assert len(scores) == 602 and all(0 <= r.score <= 1 for r in scores)
    held = [r for r in scores if r.doc_id is not None and r.doc_id < 600 and r.held_out]
    assert {r.doc_id for r in held} == {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.predicted == r.doc_id % 2 for r in held) >= 0.95 * len(held)
    assert quality_classifier.score_quality(docs, labels.limit(0)).first().score == pytest.approx(0.5)


def test_mixture_reaches_its_shares(spark):
    random.seed(6)
    words = {"en": "the of and to".split(), "de": "der die und zu".split(), "fr": "le la et de".split()}
    rows = [(i, lang := ("en", "en", "en", "de", "fr")[i % 5], " ".join(random.choices(words[lang], k=50))) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    labelled = docs.where("doc_id < 100").selectExpr("text", "lang as domain")
    weights = {"en": 0.4, "de": 0.4, "fr": 0.2}
    mixed = mixing.mix(docs, labelled, weights).collect()
    language = {i: lang for i, lang, _ in rows}
    read = {lang: sum(r.copies * r.n_tokens for r in mixed if language[r.doc_id] == lang) for lang in weights}
    for lang, share in weights.items():
        assert read[lang] / sum(read.values()) == pytest.approx(share, abs=0.02)
    assert min(r.copies for r in mixed) == 1
    copies = mixing.apply_copies(docs, mixing.mix(docs, labelled, weights))
    assert copies.columns == docs.columns and copies.select("doc_id").distinct().count() == 500
    smaller = mixing.mix(docs, labelled, weights, tokens=5000).collect()
    assert sum(r.rate * r.n_tokens for r in smaller) == pytest.approx(5000, rel=0.01) and min(r.rate for r in smaller) >= 0
    odd = table(spark, TEXTS)
    assert mixing.mix(odd, labelled, weights).count() == odd.count()
    assert mixing.mix(docs.limit(0), labelled, weights).count() == 0


def test_mixture_keeps_documents_beside_uncertain_ones(spark):
    rows = [(i, "en", "the of and to") for i in range(300)] + [(300 + i, "de", "der die und zu") for i in range(30)]
    unknown = [(400 + i, None, "qua lor mip vex") for i in range(60)]  # equally likely in both languages
    docs = spark.createDataFrame(rows + unknown, "doc_id bigint, lang string, text string")
    labelled = docs.where("lang is not null").selectExpr("text", "lang as domain")
    mixed = mixing.mix(docs, labelled, {"en": 0.5, "de": 0.5}).collect()
    assert len(mixed) == 390 and min(r.rate for r in mixed) >= 1 and min(r.copies for r in mixed) >= 1
    read = [sum(r.rate * r.n_tokens * r.posterior[i] for r in mixed) for i in range(2)]
    assert read[0] == pytest.approx(read[1], rel=0.001)


def test_mixture_reports_shares_out_of_reach(spark):
    members = spark.createDataFrame([(10, [0.5, 0.5])], "n_tokens bigint, posterior array<double>")
    with pytest.warns(UserWarning, match="misses its shares"):
        mixing.fit_rates(members, [0.9, 0.1], tokens=10.0)


@pytest.mark.parametrize("tokens", [None, 4000.0])
def test_rates_match_a_plain_fit(spark, tokens):
    random = np.random.default_rng(8)
    words, parts = random.integers(1, 50, 200), np.array([0.5, 0.3, 0.2])
    members = random.dirichlet([0.05, 0.1, 0.05], 200)
    rows = [(i, int(n), [float(x) for x in p]) for i, (n, p) in enumerate(zip(words, members))]
    rated = mixing.fit_rates(spark.createDataFrame(rows, "i int, n_tokens bigint, posterior array<double>"), parts.tolist(), tokens)
    rates, held = np.ones(200), words @ members
    for _ in range(2000):
        now = (words * rates) @ members
        size = tokens if tokens else (now / parts).max()
        rates = np.maximum(0 if tokens else 1, rates - members @ ((now - size * parts) / held))
    found = np.array([r.rate for r in rated.orderBy("i").collect()])
    assert found == pytest.approx(rates, abs=0.01) and found.min() >= (0 if tokens else 1)
    now = (words * found) @ members
    assert now / now.sum() == pytest.approx(parts, abs=0.001)
