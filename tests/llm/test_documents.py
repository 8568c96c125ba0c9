"""Operators on documents against brute-force versions. All texts and credentials here are made up."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest
import sentencepiece
import xxhash
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from salesmart.llm import decontaminate, pieces, quality_rules, secrets, simhash, token_counts

# The last columns clash with names that the operators might use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, doc string, kinds string, _row int"


def table(spark, rows):
    """(doc_id, text, lang, source) rows with extra columns."""
    return spark.createDataFrame([(*r, 7, 7, "x", "y", 7) for r in rows], SCHEMA)


def random_texts(n, seed, words=12, longest=60):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(words)] + ["Été", "漢字", "a b", "#$", "\x1c", "😀"]
    return ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\n", "\t ", " \n\n"])
                    for _ in range(rng.randrange(longest))) for _ in range(n)]


ODD = [None, "", " ", "\n\n", "x", "word " * 3_000, "a b c d e a b c d e", "a b c d e a b c d e"]


def numbered(texts):
    rows = [(i, t, "en" if i % 3 else None, "web" if i % 2 else None) for i, t in enumerate(texts)]
    return [*rows, rows[1], (None, "no id at all", None, None)]


def space_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_equal_brute_force(spark):
    rows = numbered(ODD + random_texts(60, 1))

    def measured(text):
        words, text = space_words(text), text or ""
        lines = [line for line in text.split("\n") if space_words(line)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated), failed)

    got = quality_rules.quality_report(table(spark, rows)).collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter((i, *measured(t)) for i, t, *_ in rows)
    assert not any(r["base_failed"] and r["kept"] for r in got)


def test_quality_fences_follow_the_source(spark):
    rng = random.Random(2)
    clean = [(i, " ".join(f"word{rng.randrange(5_000)}" for _ in range(40)), "en", "news") for i in range(150)]
    code = [(i + 150, " ".join(f"word{rng.randrange(5_000)} #$%&|<>#" if k % 2 else "x" for k in range(40)), "en", "code")
            for i in range(150)]
    stray = (999, code[0][1] + " stray", "en", "news")
    kept = {r["doc_id"] for r in quality_rules.keep_good(table(spark, [*clean, *code, stray])).collect()}
    assert kept == set(range(300))


LEAKY = [
    'password = "hunter2hunter2"', "PASSWD:abc", "api_key=abcdef apikey='ABCDEF' ApI_KeY : a/b+c=d.e-", "token=token=token=abcdef",
    "AKIA" + "A1" * 8, "AKIA" + "A" * 15, "0a" * 12, "0a" * 11 + "0", "😀 secret=" + "f0" * 20 + " AKIA" + "Z" * 40,
    "secret:: abcdef", "ſecret=abcdefgh", "tokentoken = AKIA" + "0" * 30, "ghp_" + "a1B2" * 9,
]


def base_spans(text):
    found = []
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
    for rank, (kind, pattern, group, least) in enumerate([
            ("assign", assign, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]):
        found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return sorted(found)


def test_secrets_equal_a_plain_search(spark):
    rng = random.Random(3)
    mixed = [" ".join(rng.sample(LEAKY, 4)) + rng.choice(["", "\n", "=", "'"]) + rng.choice(LEAKY) for _ in range(40)]
    rows = numbered(ODD + LEAKY + mixed)

    def expected(i, text):
        spans = base_spans(text)
        listed = ",".join(f"{k}:{a}:{b}" for a, _, k, b in spans)
        counts = Counter(k for _, _, k, _ in spans)
        return i, counts["assign"], counts["access"], counts["hex"], hashlib.sha256(listed.encode()).hexdigest()

    got = secrets.find_secrets(table(spark, rows))
    assert Counter(tuple(r)[:5] for r in got.collect()) == Counter(expected(i, t) for i, t, *_ in rows)
    masked = secrets.mask_secrets(table(spark, rows))
    assert masked.columns == table(spark, []).columns and masked.count() == len(rows)
    left = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert left[0] is None or left[0] == ""
    assert not any(base_spans(t) for t in left.values())
    assert left[len(ODD)] == f'password = "{secrets.MASK}"'


def test_overlapping_secrets_are_masked_whole(spark):
    key = "0123456789abcdef" * 2
    texts = {f"é secret={key}.Zx81QpLm92 end": "é secret=[secret] end", f"token: {key}-01234567-89abcdef": "token: [secret]",
             f"{key} and api_key='x.{key}', AKIA{'B2' * 8}": "[secret] and api_key='[secret]', [secret]", "token=abc": "token=abc"}
    masked = secrets.mask_secrets(table(spark, [(i, t, None, None) for i, t in enumerate([*texts, None])])).collect()
    assert {r["doc_id"]: r["text"] for r in masked} == dict(enumerate([*texts.values(), None]))


def test_trigrams_of_rules():
    assert secrets.trigram_sets(r"[0-9a-f]{24,}") is None
    assert secrets.trigram_sets(r"ghp_[a-z]+") == [frozenset({"ghp", "hp_"})]
    assert secrets.trigram_sets(r"(abc|xyz)[0-9]") == [frozenset({"abc"}), frozenset({"xyz"})]


def brute_print(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in space_words(text)]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, distance):
    """The smallest reachable node of every fingerprint, by comparing all pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(nodes, 2):
        if (a ^ b).bit_count() <= distance:
            root[find(a)] = find(b)
    members = {}
    for n in nodes:
        members.setdefault(find(n), set()).add(n)
    return {frozenset(m) for m in members.values()}


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(4)
    long = [" ".join(f"w{rng.randrange(900)}" for _ in range(400)) for _ in range(8)]
    near = [re.sub(r"^w\d+", f"edit{k}", t) for t in long for k in range(3)]
    rows = numbered(ODD + long + near + [t.upper() for t in long] + random_texts(20, 5))
    prints = {t: brute_print(t) for _, t, *_ in rows}
    lowest = {}
    for group in groups(sorted(set(prints.values())), 4):
        low = min(i for i, t, *_ in rows if i is not None and prints[t] in group) \
            if any(i is not None and prints[t] in group for i, t, *_ in rows) else None
        lowest |= dict.fromkeys(group, low)
    got = simhash.group_near_copies(table(spark, rows))
    assert Counter(map(tuple, got.collect())) == Counter((i, f"{prints[t]:016x}", lowest[prints[t]]) for i, t, *_ in rows)
    kept = simhash.keep_one_copy(table(spark, rows))
    assert kept.columns == table(spark, []).columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(
        {v for v in lowest.values() if v is not None})


def test_one_copy_stays_whatever_the_ids(spark):
    rng = random.Random(11)
    a, b, c, d = (" ".join(f"w{rng.randrange(900)}" for _ in range(400)) for _ in range(4))
    rows = [(1, a), (1, b), (2, b.upper()), (3, a), (None, c), (None, c.upper()), (None, c), (None, d), (4, d), (1, a)]
    kept = simhash.keep_one_copy(table(spark, [(*r, None, None) for r in rows])).collect()
    assert Counter((r["doc_id"], r["text"].lower()) for r in kept) == Counter([(1, a), (1, b), (None, c), (4, d)])


@pytest.mark.parametrize("block", [3, 1_000])
def test_near_links_miss_no_pair(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for distance in (1, 4, 5):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), distance)))
    hot = rng.getrandbits(64)
    values |= {hot & ~0xFFFF | rng.getrandbits(16) for _ in range(60)}  # many that share six bytes
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")).collect()
    mask = (1 << 64) - 1
    root = {v: v for v in values}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for r in links:
        root[find(r.a & mask)] = find(r.b & mask)
    found = {}
    for v in values:
        found.setdefault(find(v), set()).add(v)
    assert {frozenset(m) for m in found.values()} == groups(sorted(values), 4)


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    special = [t for t in library.get_added_tokens_decoder().values()]
    odd = ["it's  we'll\n\n  end  ", "ａｂｃ Ⅷ ² ½", "​́x", *[f"a {t.content} b{t.content}" for t in special[:3]],
           "1234567 ٣٤٥", "\U0001f468‍\U0001f469 ok", "x" * 5_000]
    rows = numbered(ODD + odd + random_texts(30, 7))
    got = token_counts.count_tokens(table(spark, rows), path).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows]
    assert Counter(map(tuple, got)) == Counter((*w, w[2] > 1024) for w in want)


def test_pieces_equal_the_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["  two  spaces ", "Ünïcode ▁ mark", "line\nline", "ﬁ ① ｱ", "unbelievably misunderstood tokenization", "y" * 900]
    rows = numbered(ODD + odd + random_texts(30, 8))
    coded = pieces.encode_pieces(table(spark, rows), path, check=True)
    got = pieces.decode_pieces(coded, path).collect()
    want = [(i, library.encode(t or "")) for i, t, *_ in rows]
    assert Counter((r.doc_id, tuple(r.pieces)) for r in got) == Counter((i, tuple(p)) for i, p in want)
    assert all(r.text == library.decode(list(r.pieces)) for r in got)
    same = {i: library.decode(library.encode(t or "")) == (t or "") for i, t, *_ in rows}
    assert all(r.round_trip == same[r.doc_id] for r in got)


def small_model(kind, scores, own=()):
    """A model with the given pieces; nothing is trained."""
    model = sentencepiece_model_pb2.ModelProto()
    for piece, score, type in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *[(p, s, 1) for p, s in scores.items()],
                               *[(p, 0, 4) for p in own]]:
        model.pieces.add(piece=piece, score=score, type=type)
    model.trainer_spec.model_type = getattr(model.trainer_spec, kind)
    model.normalizer_spec.name = "identity"
    return model.SerializeToString()


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
def test_small_models_of_both_kinds(kind):
    rng = random.Random(5)
    for trial in range(30):
        parts = {"".join(rng.choices("abc.", k=rng.randrange(2, 5))) for _ in range(12)} | {"▁" + c for c in "ab"} | {"▁▁"}
        if kind == "BPE":  # each piece is learned after its parts, as merges are
            parts = {p[:n] for p in parts for n in range(2, len(p) + 1)}
        order = [*"▁abc", *sorted(parts, key=lambda p: (len(p), rng.random()))]
        model = small_model(kind, {p: -float(i) if kind == "BPE" else -rng.randrange(8, 64) / 8 for i, p in enumerate(order)})
        library, coder = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCoder(model)
        for _ in range(200):
            text = "".join(rng.choices("aabbc. é漢\n", k=rng.randrange(12)))
            assert coder.encode(text).tolist() == library.encode(text), (order, text)


def test_other_models_are_refused():
    for model in (small_model("WORD", {"a": -1}), small_model("BPE", {"a": -1}, own=["b"]), small_model("BPE", {"a▁b": -1})):
        with pytest.raises(ValueError):
            pieces.PieceCoder(model)


def ascii_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def leaks_of(text, items):
    words, hit, found = ascii_words(text), set(), set()
    for item, passage in items:
        target = ascii_words(passage)
        n = min(10, len(target))
        windows = {tuple(target[i:i + n]) for i in range(len(target) - n + 1)} if target else set()
        for i in range(len(words) - n + 1) if n else ():
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found |= {item} - {None}
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("block_chars", [200, 16_000_000])
def test_leaks_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block_chars)
    rng = random.Random(9)
    texts = random_texts(40, 10, words=4)
    question = " ".join(f"q{rng.randrange(40)}" for _ in range(25))
    items = [(1, question), (2, "W1, w2! w3?"), (10, texts[3]), (11, None), (12, "…!"), (None, "w3 w3 w3"), (1, question), (13, "Été")]
    rows = numbered(ODD + texts + [f"so {question.upper()}. end", question[:30], f"{question} {question}"])
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_leaks(table(spark, rows), bench).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter((i, *leaks_of(t, items)) for i, t, *_ in rows)
    cut = decontaminate.remove_leaks(table(spark, rows), bench.where("item_id = 1"))
    assert cut.columns == table(spark, []).columns
    left = [r["text"] for r in cut.collect()]
    assert "so . end" in left and question[:30] in left and len(left) == len(rows) - 1


def test_empty_tables_give_empty_results(spark):
    none, folder = table(spark, []), os.environ["TOKENIZER_DIR"]
    bench = spark.createDataFrame([], "item_id long, text string")
    for found in (quality_rules.quality_report(none), quality_rules.keep_good(none), secrets.find_secrets(none),
                  secrets.mask_secrets(none), simhash.group_near_copies(none), simhash.keep_one_copy(none),
                  token_counts.count_tokens(none, f"{folder}/byte_bpe_50k.json"),
                  pieces.encode_pieces(none, f"{folder}/piece_bpe_32k.model"), decontaminate.find_leaks(none, bench)):
        assert found.count() == 0
    some = decontaminate.find_leaks(table(spark, numbered(["a b"] * 2)), bench).collect()
    assert {r["n_hit"] for r in some} == {0}
