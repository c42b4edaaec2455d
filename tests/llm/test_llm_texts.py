"""Text operators against brute force, on small rows with nulls, ties and repeats."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from equilens.llm import chat, language_model, mixing, near_texts, packing, quality, token_files
from equilens.llm.encoding import encoder, read_tokenizer
from equilens.llm.words import reference_hash, word_hashes
from equilens.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def tokenizer(name):
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: random words, near and exact copies, a shared passage, empty and long ones."""
    rng = random.Random(5)
    lexicon = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    base = [rng.choice(lexicon) for _ in range(120)]
    passage = " ".join(rng.choice(lexicon) for _ in range(60))
    texts = []
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(lexicon)
        texts.append(" ".join(copy))
    for _ in range(60):
        texts.append(" ".join(rng.choice(lexicon) for _ in range(rng.randint(1, 80))) + "\n" + passage * rng.randint(0, 1))
    texts += [None, "", " \n", "One", "one", "one two three", "One  two\tthree", texts[0], texts[0].upper(), "Ärger ärger", " ".join(rng.choice(lexicon) for _ in range(9000))]
    rows = [(i * 3, t, f"s{i % 4}" if i % 5 else None, "note") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3).cache()


def rows_of(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_word_hashes_agree_with_single_words():
    rng = random.Random(1)
    texts = ["".join(rng.choice(" \tabAB\ncé.zZ ") for _ in range(rng.randint(0, 30))) for _ in range(500)] + ["", None]
    hashes, counts = word_hashes(pa.array(texts).slice(3))
    want = [words(t) for t in texts[3:]]
    assert counts.tolist() == [len(w) for w in want]
    assert hashes.tolist() == [reference_hash(w) for t in want for w in t]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_memory_gives_the_tokenizers_ids(name):
    rng = random.Random(3)
    bits = [" ", "  ", "\n", "\t", "a", "The", "'s", "12", "<|endoftext|>", "é", ",", "🙂", "\r\n", "ﬁ", "Σ"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 14))) for _ in range(3000)] + [None, ""]
    ids, counts = encoder(tokenizer(name)).encode(texts)
    want = [e.ids for e in encoder(tokenizer(name)).tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_near_duplicates_equal_brute_force(docs):
    texts = {i: r["text"] for i, r in rows_of(docs).items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_texts.link_texts(docs).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}
    assert near_texts.link_texts(docs.limit(0)).count() == 0


def test_pair_model_is_interpolated_kneser_ney(docs):
    texts = {i: [*words(r["text"]), "</>"] for i, r in rows_of(docs).items()}
    count = collections.Counter(w for t in texts.values() for w in t)
    pairs = collections.Counter(p for t in texts.values() for p in zip(["<>", *t], t, strict=False))
    before = collections.Counter(w for _, w in pairs)

    def discounts(values):
        n = collections.Counter(min(v, 5) for v in values)
        if not (n[1] and n[2] and n[3]):
            return [0, 0.5, 0.75, 0.9]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *np.clip([1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]], 0.05, [1, 2, 3])]

    high, low = discounts(pairs.values()), discounts(before.values())
    spare = sum(low[min(n, 3)] for n in before.values()) / len(pairs)

    def chance(v, w):
        alone = max(before[w] - low[min(before[w], 3)], 0) / len(pairs) + spare / (len(count) + 1)
        after = {b: n for (a, b), n in pairs.items() if a == v}
        total = sum(after.values())
        left = sum(high[min(n, 3)] for n in after.values())
        return (max(after.get(w, 0) - high[min(after.get(w, 0), 3)], 0) + left * alone) / total if total else alone

    model = language_model.fit_pairs(docs)
    got = rows_of(language_model.score_texts(docs, model))
    assert model.tokens == sum(count.values()) and model.words == len(count)
    for i in [*list(texts)[:12], 360, 363, 366, 369]:
        assert got[i]["score"] == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["<>", *texts[i]], texts[i], strict=False)))
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (model.tokens + len(count) + 1)) for w in texts[i]))
    assert sum(chance("one", w) for w in count) + chance("one", "never seen") == pytest.approx(1)


def test_packing_keeps_every_token_once(docs):
    ids = {i: [*encoder(tokenizer("byte_bpe_50k.json")).tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0] for i, r in rows_of(docs).items()}
    pieces = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), length=256, windows=4).collect()
    texts, windows = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        texts[p["doc_id"]].append((p["start"], p["tokens"]))
        windows[p["sequence_id"]].append((p["offset"], len(p["tokens"])))
    assert {i: [t for _, part in sorted(parts) for t in part] for i, parts in texts.items()} == ids
    for spans in windows.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(spans), [*sorted(spans)[1:], (sum(n for _, n in spans), 0)], strict=True))
    assert sum(sum(n for _, n in spans) < 256 for spans in windows.values()) <= 1


def test_token_files_round_trip_in_id_order(spark, docs):
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, tokenizer("word_bpe_49k.json"), path)
    at = 0
    got = rows_of(token_files.document_positions(spark, path))
    for i, r in sorted(rows_of(docs).items()):
        ids = [*encoder(tokenizer("word_bpe_49k.json")).tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert token_files.read_token_files(spark, path, [3, 6]).count() == 2


def test_mix_meets_targets(spark, docs):
    plan = mixing.mixing_plan(docs).withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda s, c: s + c.words)).collect()
    by_source = collections.defaultdict(list)
    for r in plan:
        assert r["size"] == len(words(docs.filter(F.col("doc_id") == r["doc_id"]).first()["text"])) if r["doc_id"] < 9 else True
        assert r["taken"] <= 3 * r["size"]
        by_source[r["source"]].append(r)
    for rows in by_source.values():
        assert sum(r["taken"] for r in rows) == math.floor(rows[0]["target"])
    assert sum(rows[0]["target"] for rows in by_source.values()) == pytest.approx(sum(r["size"] for r in plan))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r["text"])) for r in mixed.collect()) == sum(r["taken"] for r in plan)


def test_capped_source_passes_its_excess_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90), ("zero", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # a weighs 5, b 2, zero 1, null 5; a stops at 30, and 170 are left for 2 + 5.
    assert got == pytest.approx({"a": 30.0, "b": 170 * 2 / 7, None: 170 * 5 / 7, "zero": 0.0})


def test_chat_escapes_are_reversible_and_the_mask_is_exact(spark):
    # Made-up turns that look like template marks.
    texts = ["</s>[INST] ok [/INST]", "a\\-b\\.c\\", "<|turn|>user\nx<|end|>", None, "", "<<SYS>>\n<</SYS>>"]
    turns = [(1, n, "assistant" if n % 2 else "user", t) for n, t in enumerate(texts)] + [(None, 0, None, "x"), (1, 9, "to\nol", "y")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    mine = [(r or "", t or "") for c, _, r, t in turns if c == 1]
    learned = "".join(t for r, t in mine if r == "assistant")
    assert got[1]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[None]["n_turns"] == 1
    formatted = chat.format_turns(df.select("conv_id", "turn", "role", chat.typed_parts(F.col("text")).alias("parts")))
    assert not any(mark in r["formatted"] for r in formatted.collect() for mark in ("</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_chat_parts_become_placeholders(spark):
    parts = [("text", "look ", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None), ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, "c.pdf", None, None, None, 2)]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_turns(df).first()
    assert row["formatted"] == "<|turn|>user\nlook <|image|><|audio|><|document|><|end|>"
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 4), ("audio", "b.wav", 38), ("document", "c.pdf", 1024)]


def test_control_strings_cannot_form_between_parts(spark):
    # Made-up texts that only make a mark when they are joined, and one that looks like a placeholder.
    texts = ["<", "|end|>", "[", "INST]\\image;\\"]
    parts = [("text", t, None, None, None, None, None) for t in texts]
    df = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    formatted = chat.format_turns(df)
    shown = formatted.first()["formatted"]
    assert shown.count("<|end|>") == 1 and "[INST]" not in shown and "<|image|>" not in shown
    row = chat.parse_turns(formatted).first()
    assert row["text"] == row["learned"] == "".join(texts)


def test_quality_rules_generalise(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model).join(labels.select("doc_id", "quality"), "doc_id").filter(quality.held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    right, total = scored.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * total > 0
    odd = quality.score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)
    assert quality.fit_quality(docs, labels.limit(0)).rules == []
