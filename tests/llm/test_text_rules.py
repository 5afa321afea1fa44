"""Quality counts, benchmark windows and source mixes against plain Python over small made-up rows."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

from headway.llm.decontamination import drop_contaminated, find_contamination
from headway.llm.quality_rules import judge_quality
from headway.llm.source_mixing import mix_sources

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def made_up_texts(seed=3, count=60):
    chance = random.Random(seed)
    words = ["the", "Cat", "sat", "on", "été", "x#1", "mat,", "and", "ran|off", "10"]
    texts = [" ".join(chance.choice(words) for _ in range(chance.randrange(0, 90))) for _ in range(count)]
    return texts + [None, "", " \n\t", "line one\nline one\n\nline one", "a\x0bb\x1cc", "word " * 3000]


def test_quality_counts_match_their_definition(table):
    texts = made_up_texts()
    rows = [(i, t, None if i % 7 == 0 else "en", "hot" if i % 3 else None, "clash") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in judge_quality(table(rows, DOCS)).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(texts):
        text, row = text or "", found[i]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)


def test_quality_outlier_is_judged_within_its_own_group(table):
    plain = " ".join(f"word{i}" for i in range(80))
    rows = [(i, plain, "en", "prose", "") for i in range(50)] + [(99, plain.replace(" ", " | # "), "en", "prose", "")]
    found = {r.doc_id: r.outlier for r in judge_quality(table(rows, DOCS), prior_rows=10).collect()}
    assert found[99] == "symbols" and set(found[i] for i in range(50)) == {None}


def test_empty_tables_give_empty_results(table):
    assert judge_quality(table([], DOCS)).count() == 0
    assert find_contamination(table([], DOCS), table([], "item_id long, text string")).count() == 0
    assert mix_sources(table([], DOCS)).count() == 0


def plain_words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_windows_match_an_exhaustive_search(table):
    chance = random.Random(5)
    pool = [f"w{i}" for i in range(6)]
    text = lambda n: " ".join(chance.choice(pool) for _ in range(n))
    items = [(i, text(14)) for i in range(8)] + [(20, "only Three words"), (21, "w1"), (22, None), (None, text(12)), (8, text(10)), (8, text(11))]
    items += [(30, items[0][1])]
    docs = [(i, text(chance.randrange(0, 60))) for i in range(30)] + [
        (40, "x " + items[0][1].upper() + "! y"), (41, "so only three words here"), (42, None), (43, items[3][1]), (43, "other words"), (None, items[5][1])]
    windows = defaultdict(set)
    for item, body in items:
        words = plain_words(body)
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[at:at + size])].add(item)
    expected = Counter()
    for doc_id, body in docs:
        words, hit, held = plain_words(body), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    held |= owners - {None}
        expected[doc_id, len(words), len(hit), len(held), sha256(",".join(sorted(map(str, held))).encode()).hexdigest(), bool(hit)] += 1
    frame, benchmark = table(docs, "doc_id long, text string"), table(items, "item_id long, text string")
    assert Counter(map(tuple, find_contamination(frame, benchmark).collect())) == expected
    clean = {key[0] for key in expected if not key[5]} - {key[0] for key in expected if key[5]}
    assert {r.doc_id for r in drop_contaminated(frame, benchmark).where("doc_id is not null").collect()} == clean


def test_mix_uses_every_document_and_reaches_its_weights(table):
    rows = [(i, "one two three four", None, "big" if i < 600 else "small" if i < 700 else None, "") for i in range(800)]
    mixed = mix_sources(table(rows, DOCS), evenness=0.95, most_repeats=3.0).collect()
    tokens, weights = Counter(), {}
    for row in mixed:
        tokens[row.source] += row.mix_tokens
        weights[row.source] = row.mix_weight
    assert {r.doc_id for r in mixed} == set(range(800))
    for source, weight in weights.items():
        assert abs(tokens[source] / sum(tokens.values()) - weight) < 0.01
    assert max(r.mix_copy for r in mixed) in (2, 3)


def test_mix_keeps_a_budget_without_cutting_into_it(table):
    rows = [(i, "w " * (i % 9), None, f"s{i % 2}", "") for i in range(400)]
    total = sum(i % 9 for i in range(400))
    used = sum(r.mix_tokens for r in mix_sources(table(rows, DOCS), budget_tokens=total // 4).collect())
    assert total // 4 - 20 <= used <= total // 4
