"""Text operators against exact libraries, brute force and round trips on small made-up rows."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightops.llm import archive, chat, html_text, lattice, lexicon, nearest, neardup, packing, quality, toxicity
from flightops.llm.tokens import BytePairs, RankEncoder, TextEncoder, tokenizer_path

ODD_TEXTS = [None, "", " ", "a", "two  spaces \n\n x ", "don't <|endoftext|> stop", "é ß 漢字 👍", "word " * 5000, "same text here", "same text here"]


def made_words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i else None, t, "en", "s", "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


def test_encoding_equals_the_tokenizers_library(spark, odd):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(tokenizer_path())
    for row in lexicon.encode_and_decode(odd, tokenizer_path(), words=5).collect():
        ids = exact.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == (row.text or "") and row.ids_sha256 == hashlib.sha256(row.ids).hexdigest()
    assert lexicon.encode_and_decode(odd.limit(0), tokenizer_path()).count() == 0


def test_encoders_agree_on_mixed_white_space():
    from tokenizers import Tokenizer

    exact, pairs, draw = Tokenizer.from_file(tokenizer_path()), BytePairs(tokenizer_path()), random.Random(3)
    texts = ["".join(draw.choices([" ", "  ", "\n", " \n", "\t", "a", "aaaa", "the", "'s", "É", "<|endoftext|>", "12", "!!", "　"], k=9)) for _ in range(3000)]
    want = [np.array(e.ids, dtype="<u4").tobytes() for e in exact.encode_batch(texts, add_special_tokens=False)]
    assert [*TextEncoder(pairs).encode(texts)] == want == [*RankEncoder(pairs).encode(texts)]


def test_long_texts_are_cut_where_no_token_reaches(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr("flightops.llm.tokens.BLOCK", 7)
    exact, pairs, draw = Tokenizer.from_file(tokenizer_path()), BytePairs(tokenizer_path()), random.Random(5)
    texts = [None, "", *("".join(draw.choices([" ", "  ", "\n", "\t", "\x1c", "aaaa", "the", "'s", "漢字", "<|endoftext|>", "12", "!!"], k=60)) for _ in range(500)), "x" * 300]
    want = [np.array(exact.encode(t or "", add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert [*TextEncoder(pairs).encode(texts)] == want == [*RankEncoder(pairs).encode(texts)]


def test_frequent_words_stay_within_the_limit(spark):
    rows = spark.createDataFrame([("x" + " often" * 50 + " some" * 9,), (" once <b> <b> some  rare rare",), (None,)], "text string")
    found = {limit: set(lexicon.frequent_words(rows, limit)) for limit in (0, 1, 2, 3)}
    assert found == {0: set(), 1: {" often"}, 2: {" often", " some"}, 3: {" often", " some", " rare"}}


def test_lexicon_finds_its_words_and_no_others(tmp_path):
    words = {w.encode(): bytes([i, 0, 0, 0]) for i, w in enumerate(["a", "ab", "abc", "bc", "xbc"])}
    path = tmp_path / "words.bin"
    path.write_bytes(lexicon.compile_words(words))
    asked = [*words, b"", b"b", b"abcd", b"x"]
    assert lexicon.Lexicon(str(path)).look_up(asked) == dict(enumerate(words.values()))


def test_main_text_of_unseen_layouts():
    field, wrong, total = html_text.trained_field(), 0, 0
    for page, labels in html_text.labelled_pages(100, seed=77):
        found = field.label([f for _, f in html_text.leaf_blocks(page)])
        wrong, total = wrong + sum(a != b for a, b in zip(found, labels, strict=True)), total + len(labels)
    assert wrong < 0.02 * total


def test_pages_with_odd_markup(spark):
    page = "<nav><a href=/>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two.<p>Three <b>four</b>.<script>x</script></article><footer>&copy; x</footer>"
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id int, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(rows).collect()}
    assert found == {1: "A & B\nOne two.\nThree four.", 2: "", 3: "", 4: ""}


def test_packing_is_whole_and_tight(spark, odd):
    rows = packing.pack_corpus(odd, tokenizer_path(), capacity=64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert len(by_sequence) == -(-sum(r.length for r in rows) // 64)
    assert {r.doc_id for r in rows} == {r.doc_id for r in odd.collect()}


def test_plan_finds_a_perfect_packing_that_best_fit_misses():
    counts = {6: 2, 5: 2, 4: 2, 3: 2, 2: 1}  # 38 tokens; four sequences of ten
    assert sum(times for _, times in packing.plan_sequences(counts, 10)) == 4


def test_lattice_sums_over_all_segmentations():
    pieces = {"a": math.log(0.5), "b": math.log(0.3), "ab": math.log(0.2)}
    found = lattice.Lattice(pieces, more=0.5).score("ab")
    assert math.isclose(math.exp(found), 0.5 * 0.2 + 0.5 * 0.5 * 0.5 * 0.3)


def test_base_scores_follow_the_counts(spark, odd):
    train = F.col("doc_id") != 3
    rows = lattice.score_texts(odd, tokenizer_path("piece_bpe_32k.model"), train).collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    known = [w for i, t in enumerate(ODD_TEXTS) if i not in (0, 3) for w in tokens(t)]
    counts = {w: known.count(w) for w in set(known)}
    for r in rows:
        mine = tokens(ODD_TEXTS[r.doc_id or 0])
        want = sum(math.log10((counts.get(w, 0) + 0.1) / (len(known) + 0.1 * (len(counts) + 1))) for w in mine)
        assert r.n_tokens == len(mine) and r.train_tokens == len(known) and math.isclose(r.base_score, want, rel_tol=1e-9)
        assert r.n_known == sum(w in counts for w in mine) and -math.inf < r.score < 0


def test_toxicity_learns_stems_and_spares_clean_texts(spark):
    # Made-up insults with made-up endings.
    text = lambda i: made_words(i, 40) + (f" zorgl{'aeiou'[i % 5]}k " + made_words(-i, 3) if i % 4 == 0 else "")
    docs = spark.createDataFrame([(i, text(i), "x") for i in range(600)] + [(600, None, "x"), (601, "", "x")], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (601, None)], "doc_id long, toxic int")
    grammar = toxicity.learn_grammar(docs, labels)
    assert grammar.stems == ("zorgl",)
    for r in toxicity.score_toxicity(docs, grammar).collect():
        assert (r.toxicity >= 0.5) == (r.doc_id < 600 and r.doc_id % 4 == 0)
    assert toxicity.learn_grammar(docs, labels.limit(0)).stems == ()


def test_exact_search_against_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, draw.normal(size=8).round(1).tolist(), 1) for i in range(700)] + [(700, None, 1), (701, [math.nan] * 8, 1), (702, [1.0] * 3, 1)]
    found = nearest.top_matches(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, rank int"), F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.floor(64 * np.array([v for _, v, _ in vectors[:700]])).astype(int)
    want = set()
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want |= {(q, n + 1, i, scores[i]) for n, i in enumerate(order)}
    assert {tuple(r) for r in found} == want


@pytest.mark.parametrize("version", [1, 2])
def test_archives_survive_conversion(spark, version):
    names = " ".join(archive.FIELDS[str(version).encode()])
    about = f"{version} 0 test\n{names}\n".encode()
    extra = "200 - - 0 f " if version == 2 else ""
    data = f"filedesc://x 0.0.0.0 20200102030405 text/plain {extra}{len(about)}\n".encode() + about + b"\n"
    payloads = {1: b"x" * 2000, 2: b"x" * 2000, 3: b"short", 4: b"short", 5: b"", 6: "é\r\n\r\nWARC/1.1\r\n".encode()}
    for n, payload in payloads.items():
        body = f"HTTP/1.1 200 OK\r\nX-Page-Id: {n}\r\n\r\n".encode() + payload
        data += f"http://h/{n} 1.2.3.4 20200102030405 text/html {extra}{len(body)}\n".encode() + body + b"\n"
    rows = archive.convert(spark.createDataFrame([(data,), (None,), (b"",)], "archive binary")).collect()
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    assert found == {
        n: (len(p), hashlib.sha1(p).hexdigest(), "revisit" if n == 1 else "response", 2 if n == 1 else None) for n, p in payloads.items()
    }
    assert all(r.payload == payloads[r.page_id] for r in rows if r.record_type == "response")


def test_quality_measures_and_verdicts(spark, odd):
    m = {r.doc_id: r.m for r in odd.select("doc_id", quality.measures().alias("m")).collect()}
    assert m[None].n_words == m[1].n_words == m[2].n_words == 0
    text = "a b c\na b c\n\nx|y #z"
    one = spark.createDataFrame([(text,)], "text string").select(quality.measures().alias("m")).first().m
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words, one.n_lines) == (8, 11, 2, 1, 6, 3)
    rows = [(i, made_words(i, 80), "en", None) for i in range(60)] + [(99, made_words(99, 80).replace(" ", "## "), "en", None), (98, "short", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("measures", quality.measures())
    assert {r.doc_id for r in quality.judge(docs).where("kept").collect()} == set(range(60))
    assert quality.judge(docs.limit(0)).count() == 0


def test_junk_fails_in_small_and_in_junk_heavy_sources(spark):
    # Made-up junk: a symbol pair after every word.
    junk = lambda i: made_words(i, 80).replace(" ", "## ")
    rows = [(i, made_words(i, 80), "en", "clean") for i in range(200)]
    rows += [(i, junk(i) if i % 5 < 2 else made_words(i, 80), "en", "mixed") for i in range(200, 250)]
    rows += [(250, junk(250), "en", "single"), (251, made_words(251, 80), "en", None), (252, junk(252), None, "single"), (253, made_words(253, 80), "xx", "single")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("measures", quality.measures())
    assert {r.doc_id for r in quality.judge(docs).where("kept").collect()} == {r[0] for r in rows if "#" not in r[1]}


def test_turns_are_recovered_from_marked_lines(spark):
    # Made-up chats; every third answer lacks its marker.
    def chat_of(i):
        lines, states = [], []
        for n in range(3):
            lines += [f"User: {made_words(i + n, 4)}?", *([""] if n == 2 else []), f"{'' if n == 2 else 'Bot: '}{made_words(i - n, 5)}.", "more text"]
            states += [2, *([3] if n == 2 else []), 4, 5]
        return i, "\n".join(lines), states

    rows = spark.createDataFrame([chat_of(i) for i in range(80)] + [(80, None, None), (81, " ", [2])], "id int, transcript string, states array<int>")
    model = chat.learn_speakers(rows.where("id % 2 = 0"))
    for r in chat.format_transcripts(rows, model).collect():
        assert [t.role for t in r.turns] == ([] if r.id >= 80 else ["user", "assistant"] * 3)
        assert r.rendered.count("<|end|>") == len(r.turns)


def test_near_duplicates_against_brute_force(spark):
    draw, texts = random.Random(4), []
    for group in range(25):
        words = made_words(group, 120).split()
        for _ in range(group % 6 + 1):
            changed = list(words)
            for _ in range(draw.randint(0, 5)):
                changed[draw.randrange(120)] = "other" + str(draw.random())
            texts.append(" ".join(changed))
    texts += [None, "", "one two", "ONE two", *texts[:5]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(neardup.shingle_hashes(t, 5).tolist()) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.group_near_duplicates(rows).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert neardup.group_near_duplicates(rows.limit(0)).count() == 0


def made_family(pages: int, pairs: int) -> list[str]:
    """Made-up pages of one template, about 0.78 similar to each other; the first ``pairs`` twos are about 0.83 similar."""
    template, texts = made_words(1, 280), []
    for i in range(pages):
        twin = i // 2 if i < 2 * pairs else -i
        texts.append(f"{template} {made_words(5000 + twin, 12)} {made_words(9000 + i, 28)}")
    return texts


def similar_pairs(texts: list[str]) -> set[tuple[int, int]]:
    sets = [set(neardup.shingle_hashes(t, 5).tolist()) for t in texts]
    return {(j, i) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)}


def test_links_within_a_large_template_family(spark):
    texts = made_family(200, 3)
    assert similar_pairs(texts) == {(0, 1), (2, 3), (4, 5)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in neardup.group_near_duplicates(rows).collect()}
    assert found == {i: i - i % 2 if i < 6 else i for i in range(200)}


def test_no_pair_is_lost_in_a_region_too_long_to_compare(spark):
    # Made-up signatures: all agree in the first three values of every tree, and a pair differs in the next one.
    orders = [np.random.default_rng(100 + t).permutation(neardup.HASHES)[:8].tolist() for t in range(neardup.TREES)]
    shared = sorted({p for order in orders for p in order[: neardup.DEPTH]})
    apart = sorted({next(p for p in order if p not in shared) for order in orders})
    draw = np.random.default_rng(1)
    values = draw.integers(0, 1 << 32, (1500, neardup.HASHES), dtype=np.uint32).repeat(2, axis=0)
    values[:, shared] = 7
    values[:, apart] = draw.integers(0, 1 << 32, (3000, len(apart)), dtype=np.uint32)
    nodes = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(values)], "id long, signature binary")
    met = {tuple(r) for r in neardup.candidates(nodes, 0.8).collect()}
    assert all((i, i + 1) in met or {(i, i), (i + 1, i + 1)} <= met for i in range(0, 3000, 2))
