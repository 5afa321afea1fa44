"""Near-duplicate groups against all pairs; toxicity and language models on held-out rows.  All texts are made up."""

import random
import re

import numpy as np
import pyarrow as pa

from headway.llm.components import connected_components
from headway.llm.jaccard_join import drop_near_duplicates, jaccard_components
from headway.llm.language_id import identify_languages, keep_known_languages, train_language_model
from headway.llm.text_arrays import LETTERS, span_hashes, text_buffers, word_spans
from headway.llm.toxicity import score_toxicity, shared_backoff, train_toxicity_model


def groups_by_all_pairs(texts):
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sorted(texts):
        for j in sorted(texts):
            shared = len(sets[i] & sets[j])
            if j < i and shared and 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_near_duplicate_groups_match_all_pairs(table):
    chance = random.Random(11)
    base = [[f"w{chance.randrange(400)}" for _ in range(chance.choice((8, 40, 120)))] for _ in range(8)]
    texts = {}
    for i in range(240):
        words = list(base[i % 8])
        for _ in range(chance.randrange(0, 4)):
            words[chance.randrange(len(words))] = f"n{chance.randrange(50)}"
        texts[i] = " ".join(words).upper() if i % 5 == 0 else " ".join(words)
    texts |= {900: None, 901: "", 902: "two words", 903: "Two  words", 904: " \n", 905: "a b c d e"}
    docs = table([(i, t, 1) for i, t in texts.items()] + [(None, texts[0], 1)], "doc_id long, text string, bucket int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()}
    expected = groups_by_all_pairs(texts)
    assert found.pop(None)[1] is None
    assert found == expected
    kept = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(i for i in texts if expected[i][1] == i) and None in kept


def test_components_of_a_long_chain_and_a_hub(table):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = table([*chain, *((7, i) for i in range(200, 260)), (None, 3), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(200, 260))}


def test_toxic_texts_score_higher_than_ordinary_ones(table):
    chance = random.Random(2)
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]

    def text(toxic):
        words = [chance.choice(plain) for _ in range(60)]
        if toxic:
            for word in ("vile", "wretch"):
                words[chance.randrange(60)] = word
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    docs = table([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = table([(i, x) for i, _, x in rows if i < 400] + [(None, 1), (3, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(docs, train_toxicity_model(docs, labels)).collect()}
    held_out = [(score[i], x) for i, _, x in rows if i >= 400]
    assert sum((s >= 0.7) == bool(x) for s, x in held_out) >= 190
    assert score[1000] < 0.7 and score[1001] < 0.7
    assert train_toxicity_model(docs, labels.where("toxic = 0")) is None


def test_backoff_counts_every_previous_word(table):
    name = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(3))
    docs = table([(" ".join(f"x{name(i)} the" for i in range(n, n + 400)),) for n in range(0, 2000, 200)] + [(None,), ("rare",)], "text string")
    data, offsets = text_buffers(pa.array(["the rare absent"]))
    words = span_hashes(data, *word_spans(data, offsets, LETTERS)[:2])
    pairs = {pair for (text,) in docs.collect() for pair in zip(["", *(text or "").split()], (text or "").split())}
    expected = [sum(b == word for _, b in pairs) / len(pairs) for word in ("the", "rare", "absent")]
    assert expected[0] > 0.4 and np.allclose(shared_backoff(docs, words), expected)


def test_language_is_found_on_held_out_texts(table):
    chance = random.Random(4)
    parts = {"en": ["the", "ing", "tion", "and"], "de": ["der", "ung", "sch", "und"], "fr": ["eau", "que", "les", "oux"], "es": ["ción", "los", "ado", "que"]}
    text = lambda lang: " ".join("".join(chance.choice(parts[lang]) for _ in range(2)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(parts) * 60)]
    docs = table(rows + [(900, None, "en"), (901, "123 !?", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id < 160"), per_language=30)
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert sum(found[i][0] == lang for i, _, lang in rows if i >= 160) >= 78
    assert found[900] == found[901] == ("und", 0.0) and all(0 <= s <= 1 for _, s in found.values())
    assert {r.doc_id for r in keep_known_languages(docs, model).collect()} == {i for i, *_ in rows}


def test_texts_in_no_known_language_go_and_without_a_model_letters_are_enough(table):
    known = {"en": "the thing and that nation ", "fr": "que les beaux oiseaux chantent "}
    rows = [(i, known[lang] * (1 + i % 7), lang) for i, lang in enumerate(["en", "fr"] * 20)]
    docs = table(rows + [(100, "жщюы ъэжщ юыъэ " * 9, None), (101, "123 !?", None)], "doc_id long, text string, lang string")
    kept = lambda model: {r.doc_id for r in keep_known_languages(docs, model).collect()}
    assert kept(train_language_model(docs)) == set(range(40))
    assert kept(None) == {*range(40), 100}


def test_repeated_ids_keep_all_links_however_rows_are_dealt(spark):
    words = [f"w{i}" for i in range(60)]
    one, near, other = " ".join(words), " ".join([*words[:-1], "x"]), " ".join(f"v{i}" for i in range(60))
    rows = [(1, one), (2, near), (1, other), (3, other.replace("v0 ", "y "))]
    for parts in (1, 4):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        assert {r.component_id for r in jaccard_components(docs).collect()} == {1}
