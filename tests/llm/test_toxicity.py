"""Test deobfuscation against exhaustive decoding and toxicity scoring on held-out examples.

The insults and their obfuscated variants are synthetic test data.
"""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tabscore.llm import deobfuscation
from tabscore.llm.deobfuscation import (
    DROPPED,
    IMPOSSIBLE,
    ORDER,
    NUM_STATES,
    NUM_SYMBOLS,
    Deobfuscator,
    Lattice,
)
from tabscore.llm.text import TextBatch
from tabscore.llm.toxicity import ToxicityModel, ToxicityParams, score_toxicity
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, count_ids, random_text

SENTENCE = (
    "you are a silly idiot and a stupid loser, but i will see the good in all scum. "
)


@pytest.fixture(scope="module")
def decoder():
    ngrams = deobfuscation.character_grams([SENTENCE * 20])
    return Deobfuscator.of_counts(
        np.bincount(ngrams, minlength=NUM_STATES * NUM_SYMBOLS)
    )


def test_next_symbol_probabilities_sum_to_one(decoder):
    np.testing.assert_allclose(
        np.exp(-decoder.gram_costs.reshape(-1, NUM_SYMBOLS)[1:] / 100).sum(axis=1),
        1,
        atol=0.01,
    )


@pytest.mark.parametrize(
    ("disguised", "restored"),
    [
        ("You 1d10t!", "you idiot!"),
        ("a $tup!d l0000ser", "a stupid loser"),
        ("the i d i o t and the s.c.u.m", "the idiot and the scum"),
        ("5 1 l l y  stuuuuupid id-iot", "silly  stupid idiot"),
        ("I will see all 1337 for $5, good!", "i will see all 1337 for $5, good!"),
        ("the i. d. i. o. t and the s - c - u - m", "the idiot and the scum"),
        ("the l  o  s  e  r and the s/c/u/m", "the loser and the scum"),
        ("y o u  i d i o t", "you  idiot"),
        ("id\u200bi\u00adot Ｌｏｓｅｒ ⓢⓒⓤⓜ", "idiot loser scum"),
        ("\u0456d\u0456\u043et l\u03bfser", "idiot loser"),
        ("st*pid sc*m l*o*s*e*r", "stupid scum loser"),
        ("сорок и τόπος, *good* and/or 2*3", "сорок и τόπος, *good* and/or 2*3"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(
    decoder, disguised, restored
):
    assert decoder.restore(["a a", disguised, "1d"]).texts(ORDER)[1] == restored


@pytest.mark.parametrize("joint", [" ", ".", ""])
def test_viterbi_cost_matches_reference_decoder_on_long_leetspeak(decoder, joint):
    words = Random(0).choices(
        ["1d107", "5111y", "$7up1d", "105333r", "5cum", "600d"], k=200
    )
    code_points = TextBatch.of([joint.join(words)], ORDER).points
    lattice = Lattice.of(code_points, decoder.channel)
    row_by_position = dict(zip(lattice.positions.tolist(), range(len(code_points))))
    viterbi_path = decoder.viterbi(code_points, lattice)

    def compute_min_cost(get_candidates):
        state_costs = {0: 0}
        for position, code_point in enumerate(code_points):
            row = row_by_position.get(position)
            next_costs = {}
            for (state, total), candidate in product(
                state_costs.items(), [None] if row is None else get_candidates(row)
            ):
                decoded, cost = (
                    (code_point, 0)
                    if row is None
                    else (lattice.points[row, candidate], lattice.costs[row, candidate])
                )
                if candidate != DROPPED:
                    ngram = state * NUM_SYMBOLS + int(
                        deobfuscation.symbol_table()[decoded]
                    )
                    state = ngram % NUM_STATES if ngram % NUM_SYMBOLS else 0
                    total = total + int(decoder.gram_costs[ngram])
                if state or candidate != DROPPED:
                    next_costs[state] = min(
                        next_costs.get(state, np.inf), total + int(cost)
                    )
            state_costs = next_costs
        return min(state_costs.values())

    assert compute_min_cost(lambda row: [viterbi_path[row]]) == compute_min_cost(
        lambda row: np.flatnonzero(lattice.costs[row] >= 0)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.text("il1!0o$s .*\u043e", max_size=8))
def test_viterbi_finds_minimum_cost_path(decoder, text):
    code_points = TextBatch.of([text], ORDER).points
    lattice = Lattice.of(code_points, decoder.channel)

    def compute_path_cost(path):
        choice_by_position = dict(
            zip(lattice.positions.tolist(), enumerate(path), strict=True)
        )
        total = state = 0
        for position, code_point in enumerate(code_points):
            if choice := choice_by_position.get(position):
                code_point = lattice.points[choice]
                total = total + int(lattice.costs[choice])
                if choice[1] == DROPPED:
                    total += 0 if state else np.inf
                    continue
            symbol = int(deobfuscation.symbol_table()[code_point])
            total += int(decoder.gram_costs[state * NUM_SYMBOLS + symbol])
            state = deobfuscation.advance_states(state, symbol)
        return total

    all_paths = product(
        *(np.flatnonzero(costs != IMPOSSIBLE) for costs in lattice.costs)
    )
    assert compute_path_cost(decoder.viterbi(code_points, lattice)) == min(
        map(compute_path_cost, all_paths)
    )


def test_model_trained_on_plain_insults_detects_obfuscated_insults_in_long_texts(spark):
    rows = [
        (n, random_text(n) + (" You idiot." if n % 5 == 0 else " You friend."), None)
        for n in range(300)
    ]
    docs = make_documents(spark, rows).withColumn("toxic", col("doc_id") % 5 == 0)
    model = ToxicityModel.fit(
        docs, Deobfuscator.fit(docs), params=ToxicityParams(max_examples=120)
    )
    long_text = random_text(0, 20_000)
    insults = (
        "1d10t",
        "I D I O T",
        "idiooooot",
        "i.d.!.0.t",
        "i - d - i - o - t",
        "id*ot",
    )
    assert (model.scores([f"{long_text} {insult}" for insult in insults]) > 0.8).all()
    assert (model.scores([long_text, "", "You friend."]) < 0.05).all()


def test_flags_single_insults_but_not_boilerplate_from_toxic_duplicates(spark):
    insults = "idiot moron clown loser scum trash jerk fool".split()
    boilerplate = random_text(0, 900, "bb")
    rows = [
        (
            n,
            " ".join([random_text(n), *Random(n).sample(insults, 4 * (n % 5 == 0))]),
            None,
        )
        for n in range(600)
    ]
    rows += [
        (-5 * n, f"{boilerplate} idiot {random_text(n, 2)}", None)
        for n in range(1, 300)
    ]
    docs = make_documents(spark, rows).withColumn("toxic", col("doc_id") % 5 == 0)
    model = ToxicityModel.fit(docs, Deobfuscator.fit(docs))
    assert (model.scores(insults) > 0.5).all() and model.scores([boilerplate])[0] < 0.05


def test_handles_edge_case_rows_single_class_and_empty_input(odd_docs, no_docs):
    labelled = odd_docs.withColumn("toxic", when(col("doc_id") < 5, 0))
    model = ToxicityModel.fit(labelled, Deobfuscator.fit(odd_docs))
    rows = score_toxicity(odd_docs, model).collect()
    assert count_ids(rows) == count_ids(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.01 for row in rows
    )
    assert (
        odd_docs.where("doc_id = 3").select(model.deobfuscator.restored()).first()[0]
        == ""
    )
    untrained = ToxicityModel.fit(
        no_docs.withColumn("toxic", lit(1)), Deobfuscator.fit(no_docs)
    )
    assert (
        score_toxicity(no_docs, untrained).collect() == []
        and untrained.scores(["a " * 50_000])[0] < 0.01
    )
