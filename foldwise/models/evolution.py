"""Symbolic regression by genetic programming, with one pass over the data per generation."""

import logging
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import COMPARISON_DECIMALS
from foldwise.models.formulas import OPERATIONS, Formula, evaluate, is_leaf
from foldwise.models.sums import ExampleBatch, sum_per_fit
from foldwise.runtime import cached, materialise
from foldwise.sources.journal import Journal

logger = logging.getLogger(__name__)


class Generation(NamedTuple):
    """Candidate formulas and their errors, which are infinite on overflow."""

    candidates: list[Formula]
    errors: list[float]


def _iter_subtrees(
    formula: Formula, path: tuple[int, ...] = ()
) -> Iterator[tuple[tuple, Formula]]:
    """Yield every ``(path, subtree)`` pair, where the path lists argument indices from the root."""
    yield path, formula
    if not is_leaf(formula):
        for i in range(1, len(formula)):
            yield from _iter_subtrees(formula[i], (*path, i))


def _replace_subtree(
    formula: Formula, path: Sequence[int], subtree: Formula
) -> Formula:
    if not path:
        return subtree
    i = path[0]
    return (
        *formula[:i],
        _replace_subtree(formula[i], path[1:], subtree),
        *formula[i + 1 :],
    )


def depth_of(formula: Formula) -> int:
    """Return the depth of the expression tree, including its column and constant leaves."""
    return 1 + max(len(path) for path, _ in _iter_subtrees(formula))


@dataclass(frozen=True)
class GeneticSearch:
    """Tournament selection, subtree crossover and subtree mutation (Koza 1992)."""

    inputs: Sequence[str]
    n_candidates: int = 100
    crossover_rate: float = 0.9
    mutation_rate: float = 0.1
    tournament_size: int = 2
    seed: int = 29
    max_depth: int = 30
    new_depth: int = 4

    def _new_formula(self, rng: random.Random, depth: int) -> Formula:
        if depth == 0:
            is_constant = rng.random() < 0.2
            return (
                rng.randrange(10_000) / 10_000
                if is_constant
                else rng.choice(self.inputs)
            )
        op_name = rng.choice(list(OPERATIONS))
        depths = (rng.randrange(depth) for _ in range(OPERATIONS[op_name].n_arguments))
        return (
            op_name,
            *(self._new_formula(rng, child_depth) for child_depth in depths),
        )

    def _offspring(self, rng: random.Random, parents: Generation) -> Formula:
        def select_parent() -> Formula:
            tournament = rng.choices(range(len(parents.errors)), k=self.tournament_size)
            return parents.candidates[min(tournament, key=parents.errors.__getitem__)]

        def replace_random_subtree(formula: Formula, subtree: Formula) -> Formula:
            modified = _replace_subtree(
                formula, rng.choice(list(_iter_subtrees(formula)))[0], subtree
            )
            return modified if depth_of(modified) <= self.max_depth else formula

        child = select_parent()
        if rng.random() < self.crossover_rate:
            child = replace_random_subtree(
                child, rng.choice(list(_iter_subtrees(select_parent())))[1]
            )
        if rng.random() < self.mutation_rate:
            child = replace_random_subtree(
                child, self._new_formula(rng, rng.randrange(self.new_depth))
            )
        return child

    def breed(self, generation_idx: int, parents: Generation | None) -> list[Formula]:
        """Generate candidates, seeding each generation separately so resumed runs are reproducible."""
        rng = random.Random(f"{self.seed}/{generation_idx}")
        if parents is None:
            depths = (1 + i % self.new_depth for i in range(self.n_candidates))
            return [self._new_formula(rng, depth) for depth in depths]
        return [self._offspring(rng, parents) for _ in range(self.n_candidates)]

    def _squared_errors(
        self, agg_df: DataFrame, n_tasks: int, candidates: list
    ) -> np.ndarray:
        def compute_batch_sse(batch: ExampleBatch) -> np.ndarray:
            columns = dict(
                zip(self.inputs, np.ascontiguousarray(batch.features.T), strict=True)
            )
            predictions = (
                np.maximum(evaluate(formula, columns), 0) for formula in candidates
            )
            with np.errstate(all="ignore"):
                return np.array(
                    [batch.weight @ (pred - batch.label) ** 2 for pred in predictions]
                )

        sse = sum_per_fit(agg_df, compute_batch_sse, n_tasks).get(
            0, np.zeros(len(candidates))
        )
        return np.where(np.isnan(sse), np.inf, sse)

    def run(
        self, train_df: DataFrame, n_generations: int, journal: Journal
    ) -> list[Generation]:
        """Run the search and return the random initial population and every later generation.

        The input needs ``features`` and ``label``. Rows with identical features get identical
        predictions, so they are aggregated first: their squared error is that of their mean label
        plus a within-group term that no formula affects. Generations already checkpointed in the
        journal are not re-evaluated.
        """
        agg_df = materialise(
            train_df.groupBy("features").agg(
                F.lit(0).alias("fit"),
                F.count("*").alias("weight"),
                F.avg("label").alias("label"),
                F.var_pop("label").alias("variance"),
            )
        )
        n_rows, within_group_sse = agg_df.selectExpr(
            "nvl(sum(weight), 1)", "nvl(sum(weight * variance), 0D)"
        ).first()
        generations = []
        n_tasks = agg_df.rdd.getNumPartitions()
        with cached(agg_df):
            for generation_idx in range(n_generations + 1):
                if generation_idx in journal:
                    generations.append(Generation(**journal.note(generation_idx)))
                    continue
                candidates = self.breed(
                    generation_idx, generations[-1] if generations else None
                )
                sse = self._squared_errors(agg_df, n_tasks, candidates)
                rmse = np.sqrt((sse + within_group_sse) / n_rows)
                # Round so that floating-point summation order cannot affect tournament selection.
                generation = Generation(
                    candidates, rmse.round(COMPARISON_DECIMALS).tolist()
                )
                journal.commit(generation_idx, **generation._asdict())
                generations.append(generation)
                logger.info(
                    "generation %d: lowest error %.6f",
                    generation_idx,
                    min(generation.errors),
                )
        return generations


def best_formula(generations: Sequence[Generation]) -> Formula:
    """Return the formula with the lowest error across all generations, taking the first on ties."""
    scored = (
        pair for g in generations for pair in zip(g.errors, g.candidates, strict=True)
    )
    return min(scored, key=lambda pair: pair[0])[1]
