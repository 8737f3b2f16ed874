"""The corpus operators against plain calculations over the same small documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (bpe, chat_views, exact_dedup, jobs, language_id, mixing, near_dedup, quality_model,
                            quality_rules, repeated_passages, suffix_tree_lm)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}


def texts_of(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.collect()}


def test_exact_duplicates_keep_the_largest_id(odd_docs):
    groups = defaultdict(list)
    for i, text in texts_of(odd_docs).items():
        groups[text].append(i)
    got = by_id(exact_dedup.exact_duplicates(odd_docs))
    for text, ids in groups.items():
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(ids), len(ids), i == max(ids))
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    left = exact_dedup.drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert {r["doc_id"] for r in left.collect()} == {max(ids) for ids in groups.values()}


def test_exact_duplicates_without_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a"), (None, "b"), (2, "c"), (2, "c")], "doc_id long, text string")
    got = Counter((r["doc_id"], r["keep_id"], r["kept"]) for r in exact_dedup.exact_duplicates(rows).collect())
    assert got == {(None, 1, False): 2, (1, 1, True): 1, (None, None, True): 1, (2, 2, True): 2}
    left = Counter((r["doc_id"], r["text"]) for r in exact_dedup.drop_exact_duplicates(rows).collect())
    assert left == {(1, "a"): 1, (None, "b"): 1, (2, "c"): 2}


def near_components(texts, words_each, percent):
    """Components by comparing all pairs."""
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(text.translate(low))
        sets[i] = {tuple(w[k:k + words_each]) for k in range(max(1, len(w) - words_each + 1))} if w else set()
    smallest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and smallest[a] > smallest[b]:
                    smallest[a], changed = smallest[b], True
    return {i: (len(sets[i]), smallest[i]) for i in sets}


def test_near_duplicates_equal_all_pairs(odd_docs):
    want = near_components(texts_of(odd_docs), 4, 80)
    got = by_id(near_dedup.near_duplicates(odd_docs, words_each=4))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == want
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())
    assert len(set(want.values())) < len(want)


def test_links_in_blocks_equal_all_pairs():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 14, 12).astype("u8")) for _ in range(40)]
    got = near_dedup._links_in_block(list(range(40)), list(range(40)), [True] * 40, [s.tobytes() for s in sets], 80)
    want = {(a, b) for a in range(40) for b in range(40) if a != b
            and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}
    assert set(got) == want


def test_repeated_passages_equal_counted_strings(odd_docs):
    data = {i: t.encode() for i, t in texts_of(odd_docs).items()}
    counts = Counter(d[k:k + 200] for d in data.values() for k in range(len(d) - 199))
    got = by_id(repeated_passages.remove_repeats(odd_docs))
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            if counts[d[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = np.frombuffer(d, "u1")[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept_bytes"])) == (
            len(d), int(gone.sum()), spans, kept)


def test_repeated_passages_next_to_rows_without_an_id(spark):
    # Made-up text: one passage in different surroundings, next to equal rows without an id.
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, alone = "<" + prose(298) + ">", prose(500)
    nameless = prose(300) + "1" + passage + "1" + prose(300)
    rows = [(None, nameless), (None, nameless), (1, prose(300) + "2" + passage + "2" + prose(300)), (2, alone),
            (None, prose(300) + "3" + passage + "3" + prose(300))]
    got = Counter((r["doc_id"], r["n_removed"]) for r in repeated_passages.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {(None, len(nameless)): 2, (1, 300): 1, (2, 0): 1, (None, 300): 1}


def test_bpe_equals_the_library_and_decodes(spark, odd_docs):
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    # Made-up text with marks that the vocabulary treats specially, and letters from other scripts.
    marked = spark.createDataFrame([(i, t) for i, t in enumerate(
        ["a<|endoftext|>b", "It's ΑΣ", "漢字 ½ x²", "ab" * 3000, "a\x1cb\x85c", "İ é"], 1000)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(marked)
    columns = bpe.BpeColumns(spark, path)
    rows = docs.select("text", columns.encode(F.col("text")).alias("ids")).select("text", "ids", columns.decode(F.col("ids")).alias("back"))
    for row in rows.collect():
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["back"] == library.decode(want, skip_special_tokens=False)


def test_language_accuracy_on_held_out_documents(spark, sf_small):
    rows = jobs.document_languages(spark, sf_small).join(jobs.documents(spark, sf_small).select("doc_id", "lang"), "doc_id")
    held = rows.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert held > 0.97


def test_language_of_odd_documents(odd_docs, no_docs):
    dictionaries = language_id.learn_dictionaries(odd_docs)
    assert set(dictionaries) == {"en", "fr"}
    got = by_id(odd_docs.select("doc_id", "text", language_id.guess_language(F.col("text"), dictionaries).alias("g")))
    for row in got.values():
        assert (row["g"]["lang_pred"] == "und") == (not any(c.isalpha() for c in row["text"] or ""))
        assert 0 <= row["g"]["score"] <= 1
    assert language_id.learn_dictionaries(no_docs) == {}


def test_every_language_has_a_dictionary(spark):
    # Made-up languages, each with words of its own.
    rng = random.Random(8)
    words = {f"l{i}": ["".join(rng.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(12)] for i in range(230)}
    rows = [(k, " ".join(rng.choice(w) for _ in range(40))) for k, w in words.items() for _ in range(2)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    dictionaries = language_id.learn_dictionaries(docs)
    assert set(dictionaries) == set(words)
    guessed = language_id.guess_all([t for _, t in rows], dictionaries)
    assert [g[0] for g in guessed] == [k for k, _ in rows]


def test_texts_between_languages_are_rejected_and_clean_ones_are_not(spark, sf_small):
    docs = jobs.documents(spark, sf_small).select("doc_id", "text", "lang").filter("length(text) > 600 and lang is not null")
    dictionaries = language_id.learn_dictionaries(docs.filter("doc_id % 2 = 0"))
    clean = [(r["lang"], r["text"]) for r in docs.filter("doc_id % 2 = 1").orderBy("doc_id").collect()]
    # Made-up texts: halves of two languages, and random letters.
    mixed = [a[:600] + " " + b[:600] for (k, a), (m, b) in zip(clean, clean[1:]) if k != m]
    rng = random.Random(2)
    unknown = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(900)) for _ in range(100)]
    rows = [("clean", t) for _, t in clean] + [("mixed", t) for t in mixed] + [("unknown", t) for t in unknown]
    texts = spark.createDataFrame(rows, "kind string, text string")
    left = Counter(r["kind"] for r in language_id.drop_rejected(texts, dictionaries).collect())
    assert left["clean"] > 0.97 * len(clean)
    assert left["mixed"] < 0.35 * len(mixed)
    assert left["unknown"] < 0.05 * len(unknown)


def test_mix_meets_targets(odd_docs):
    rows = jobs.mix_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["copies"] <= 2 for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source_names"][0]] += r["copies"] * r["size"]
        target[r["source_names"][0]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 40 for s in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(r["size"] for r in rows))


def test_route_prefers_fresh_text_and_moves_earlier_flow():
    # Source 0 can also use the pattern {0, 1}; source 1 has nothing else.
    assert mixing.route([((0,), 100), ((0, 1), 100)], [100, 100]) == [100, 100]
    assert mixing.route([((0,), 100), ((0, 1), 100)], [150, 50]) == [100, 100]
    assert sum(mixing.route([((0,), 10), ((1,), 10)], [20, 5])) == 25


def test_rule_counts(odd_docs):
    got = by_id(quality_rules.judge_documents(odd_docs))
    for i, text in texts_of(odd_docs).items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_a_bad_host_is_rejected_whole_and_a_small_one_is_not(spark):
    hosts = spark.createDataFrame([("bad", 1000, 900), ("good", 1000, 10), ("other", 1000, 20), ("tiny", 1, 1)], "host string, n long, failed long")
    rates = {r["host"]: r["rate"] for r in quality_rules.shrunken_rates(hosts).collect()}
    assert rates["bad"] > 0.8 and rates["good"] < 0.1 and rates["tiny"] < 0.9


def test_quality_model_on_held_out_documents(spark, sf_small):
    rows = jobs.quality_scores(spark, sf_small).join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id")
    assert rows.filter("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_quality_model_finds_an_interaction():
    rows = np.random.default_rng(1).random((4000, 2))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype("f8")
    model = quality_model.fit(rows, labels)
    assert ((model.probability(rows) > 0.5) == labels).mean() > 0.9


def test_word_scores(odd_docs):
    texts = {i: [*(w.decode() for w in t.encode().lower().split()), " "] for i, t in texts_of(odd_docs).items()}
    counts = Counter(w for words in texts.values() for w in words)
    got = by_id(suffix_tree_lm.score_texts(odd_docs, odd_docs))
    floor = math.log10(counts.total() + len(counts) + 1)
    for i, words in texts.items():
        assert got[i]["n_tokens"] == got[i]["n_known"] == len(words)
        assert math.isclose(got[i]["base_score"], sum(math.log10(counts[w] + 1) - floor for w in words), rel_tol=1e-9)


def test_contexts_predict_better_than_single_words(spark):
    # Made-up text in which every word follows from the one before it.
    docs = spark.createDataFrame([(i, "a b c d " * 30) for i in range(40)], "doc_id long, text string")
    row = suffix_tree_lm.score_texts(docs, docs).first()
    assert row["score"] > 0.2 * row["base_score"] and row["score"] < 0


def plain_tree_score(texts, learned, depth=3):
    """log10 probabilities from nested dictionaries, one word at a time."""
    split = lambda text: tuple((text or "").encode().lower().split()) + (b" ",)
    grams = Counter(w[k:k + n] for w in map(split, learned) for n in range(1, depth + 2) for k in range(len(w) - n + 1))
    words = {g: n for g, n in grams.items() if len(g) == 1}
    floor = sum(words.values()) + len(words) + 1
    after = defaultdict(dict)
    for g, n in grams.items():
        if len(g) > 1 and n >= suffix_tree_lm.LEAST_SUCCESSOR and grams[g[:-1]] >= suffix_tree_lm.LEAST_CONTEXT:
            after[g[:-1]][g[-1]] = n
    states = {}

    def chance(context, word):
        if not context:
            return (words.get((word,), 0) + 1) / floor
        shorter = chance(context[1:], word)
        if context not in states:
            return shorter
        rest = grams[context] - sum(after[context].values()) + suffix_tree_lm.SMOOTHING
        return (after[context].get(word, 0) + rest * shorter) / (grams[context] + suffix_tree_lm.SMOOTHING)

    for context in sorted(after, key=len):
        if len(context) == 1 or context[1:] in states:
            gain = sum(n * math.log(n / grams[context] / chance(context[1:], w)) for w, n in after[context].items())
            if gain >= suffix_tree_lm.LEAST_DIVERGENCE:
                states[context] = True
    scores = [sum(math.log10(chance(w[max(0, k - depth):k], w[k])) for k in range(len(w))) for w in map(split, texts)]
    return scores, Counter(map(len, states))


@pytest.mark.parametrize("held", [1 << 20, 20, 0])
def test_tree_scores_equal_a_plain_tree(spark, monkeypatch, held):
    # Made-up text: a word mostly follows from the three before it; some words are rare.
    rng = random.Random(4)
    texts = [None, "", "never seen"]
    for _ in range(150):
        words = [rng.choice("abcd") for _ in range(3)]
        for _ in range(120):
            follows = "abcd"[sum(k * ord(w[0]) for k, w in zip((5, 7, 9), words[-3:])) // 3 % 4]
            words.append(follows if rng.random() < 0.8 else rng.choice(["a", "b", "C", "d", f"r{rng.randrange(300)}"]).lower())
        texts.append(" ".join(words))
    monkeypatch.setattr(suffix_tree_lm, "HELD_SEQUENCES", held)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(suffix_tree_lm.score_texts(docs, docs.filter("doc_id <> 2")))
    want, depths = plain_tree_score(texts, texts[:2] + texts[3:])
    assert depths[3] > 10
    assert all(math.isclose(got[i]["score"], score, rel_tol=1e-9) for i, score in enumerate(want))


def test_frequent_contexts_are_kept_in_a_large_corpus(spark):
    # Made-up text: "left" is always followed by "right", 100 times among 400,000 other words.
    docs = spark.createDataFrame([(i, "left right " + "x y z w " * 1000) for i in range(100)], "doc_id long, text string")
    pair = spark.createDataFrame([(0, "left right")], "doc_id long, text string")
    row = suffix_tree_lm.score_texts(pair, docs).first()
    assert row["score"] > row["base_score"] + 2


def test_a_context_is_sent_once_with_all_its_successors():
    # Made-up keys: ten contexts, each followed by up to 500 different words; the first is a wide one.
    rng = np.random.default_rng(2)
    contexts, words = (rng.integers(1, 1 << 63, n, dtype="u8") for n in (10, 500))
    before, after = rng.choice(contexts, 20_000), rng.choice(words, 20_000)
    rows = suffix_tree_lm._successor_lists(before, after, contexts[:1]).to_pylist()
    got = [((r["before"], a), n) for r in rows for a, n in zip(r["after"], r["n"], strict=True)]
    assert len(got) == len(dict(got)) and dict(got) == Counter(zip(before.tolist(), after.tolist()))
    sent = Counter(r["before"] for r in rows)
    assert 100 < sent.pop(int(contexts[0])) <= 256 and set(sent.values()) == {1}


def test_rows_sent_do_not_grow_with_the_contexts():
    # Made-up names: 20,000 contexts with successors that are numbered or go by a hash.
    rng = np.random.default_rng(3)
    before = rng.integers(0, 20_000, 100_000, dtype="u8")
    after = np.where(rng.random(100_000) < 0.8, rng.integers(0, 1 << 18, 100_000, dtype="u8"), rng.integers(1, 1 << 64, 100_000, dtype="u8"))
    lists = suffix_tree_lm._successor_lists(before, after, np.arange(3, dtype="u8"))
    rows = suffix_tree_lm._grouped_lists(lists).to_pylist()
    assert len(rows) == len({r["group"] for r in rows}) <= suffix_tree_lm.GROUPS < lists.num_rows
    got = [((b, ((high << 16) | (low & 0xFFFF)) % (1 << 64)), n)
           for r in rows for b, low, high, n in zip(r["before"], r["low"], r["high"], r["n"], strict=True)]
    assert len(got) == len(dict(got)) and dict(got) == Counter(zip(before.tolist(), after.tolist()))


def test_views_of_a_conversation(spark):
    # Made-up chat turns, among them a repeated one, a nameless speaker and a text that poses as a turn.
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|assistant|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
        (1, 3, None, None), (1, 4, "ann", "Bye"), (None, None, "eve", "?")], "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["participant"]): r for r in chat_views.participant_views(turns).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (None, "eve")}
    ann = got[1, "ann"]
    assert ann["text"] == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |assistant|><|end|>\n<|user|>\nbob: Hello<|end|>\n"
                           "<|user|>\nunknown: <|end|>\n<|assistant|>\nBye<|end|>\n")
    assert [ann["text"][s["start"]:s["end"]] for s in ann["learn"]] == ["Hi < |assistant|><|end|>\n", "Bye<|end|>\n"]


def plain_view(turns, participant):
    """A rendered dialogue and what is to be learned from it, one turn at a time."""
    text, learned = "", []
    for _, speaker, said in sorted(turns):
        head = "<|assistant|>\n" if speaker == participant else "<|system|>\n" if speaker == "system" else f"<|user|>\n{speaker}: "
        if speaker == participant:
            learned.append((len(text + head), len(text + head + said + "<|end|>\n")))
        text += head + said + "<|end|>\n"
    return text, learned


def test_a_dialogue_of_many_turns_is_rendered_whole_for_everyone(spark):
    # Made-up chat turns; eve speaks only at the end.
    turns = [(0, "system", "Be kind.")] + [(i, "eve" if i > 590 else "ann" if i % 2 else "bob", f"t{i}") for i in range(1, 600)]
    rows = chat_views.participant_views(spark.createDataFrame([(1, *t) for t in turns], "conv_id long, turn long, role string, text string")).collect()
    assert {(r["part"], r["participant"], r["n_turns"]) for r in rows} == {(0, name, 600) for name in ("ann", "bob", "eve")}
    assert len(rows) == 3
    for r in rows:
        assert (r["text"], [tuple(s) for s in r["learn"]]) == plain_view(turns, r["participant"])


def test_later_parts_of_a_long_dialogue_have_its_scene_and_the_turns_before(spark, monkeypatch):
    # Made-up chat turns, too many for one part; eve speaks only at the end, and one turn has no number.
    monkeypatch.setattr(chat_views, "PART_CHARACTERS", 6_000)
    turns = [(0, "system", "Be kind.")] + [(i, "eve" if i > 590 else "ann" if i % 2 else "bob", f"t{i}") for i in range(1, 600)]
    rows = chat_views.participant_views(spark.createDataFrame(
        [(1, *t) for t in turns] + [(1, None, "ann", "t999")], "conv_id long, turn long, role string, text string")).collect()
    parts = sorted({r["part"] for r in rows})
    assert parts == list(range(-1, len(parts) - 1)) and len(parts) > 3
    assert len(rows) == 3 * len(parts) == len({(r["part"], r["participant"]) for r in rows})
    for name in ("ann", "bob", "eve"):
        views, done = {r["part"]: r for r in rows if r["participant"] == name}, 0
        for part in parts[1:]:
            row = views[part]
            context = turns[:1] + turns[max(1, done - 8):done] if part else []
            opening, own = plain_view(context, name)[0], turns[done:done + row["n_turns"]]
            text, learned = plain_view(own, name)
            assert row["text"] == opening + text
            assert [tuple(s) for s in row["learn"]] == [(a + len(opening), b + len(opening)) for a, b in learned]
            done += row["n_turns"]
        assert done == len(turns)
        assert views[-1]["text"] == plain_view(turns[:1], name)[0] + plain_view([(0, "ann", "t999")], name)[0]


def test_turns_of_an_overfull_part_stay_in_order(spark):
    # Made-up chat turns that all repeat a few numbers.
    turns = spark.createDataFrame([(1, i // 500, "ann", f"t{i:04}") for i in range(3000)],
                                  "conv_id long, turn long, role string, text string")
    rows = chat_views.participant_views(turns).collect()
    learned = sorted([re.search(r"\d+", r["text"][s["start"]:s["end"]])[0] for s in r["learn"]] for r in rows)
    assert len(rows) == 1 and [int(i) for part in learned for i in part] == list(range(3000))


@pytest.mark.parametrize("apply", [
    exact_dedup.exact_duplicates, near_dedup.near_duplicates, repeated_passages.remove_repeats, jobs.mix_documents,
    quality_rules.judge_documents, lambda d: suffix_tree_lm.score_texts(d, d)])
def test_empty_tables_give_empty_results(no_docs, apply):
    assert apply(no_docs).count() == 0


def test_likelihoods_of_rows_without_ids_of_their_own(spark):
    rows = [(None, "a b"), (None, "c"), (1, "a"), (1, "b b b"), (2, "a"), (2, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r["doc_id"], r["n_tokens"]) for r in suffix_tree_lm.score_texts(docs, docs).collect())
    assert got == Counter((i, len(text.split()) + 1) for i, text in rows)


def test_the_mix_takes_every_row_as_often_as_it_asks(spark):
    """Repeated rows, missing ids and columns named like the mix's own (rows made up for the test)."""
    rows = [(None if i % 10 == 0 else i // 2, "word " * (i % 40), f"s{i % 3}", i, "x", None) for i in range(600)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, copy string, row string")
    asked = Counter()
    for r in jobs.mix_documents(docs).collect():
        asked[r["doc_id"], r["source_names"][0], r["size"]] += r["copies"]
    taken = jobs.mixed_documents(docs)
    assert taken.columns == docs.columns
    assert Counter((r["doc_id"], r["source"], len(r["text"].split())) for r in taken.collect()) == +asked
    assert {r["copies"] for r in taken.collect()} <= set(range(600))
