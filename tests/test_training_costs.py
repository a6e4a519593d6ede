"""Runtime, disk and memory usage stay bounded when training models and computing statistics on large datasets."""

import gc
import pickle
import time
import tracemalloc
import weakref
from contextlib import ExitStack, closing
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf
from lendlens.models import forest, histograms, shapley, validation_curve
from lendlens.models.binned_rows import BinnedRows, Block, layout, build_packed_blocks
from lendlens.models.bins import _collect_low_cardinality_values
from lendlens.models.boosting import grow_trees, train_boosted
from lendlens.models.bundles import choose_bundles
from lendlens.models.fitted import BoostedModel
from lendlens.models.narrow_sums import SumCodec
from lendlens.models.trees import Node, Tree, build_routing_grid, sum_leaf_values
from lendlens.operators import correlation
from lendlens.operators.ranking_quality import ranking_metrics
from lendlens.session import ship_package
from lendlens.sources import storage
from tests.planted import FAST_MODEL_SETTINGS, as_arrays
from tests.support import make_dataframe

TWO_ROUND_SETTINGS = {"xgb": replace(FAST_MODEL_SETTINGS["xgb"], max_rounds=2)}


def test_partition_count_adapts_to_number_of_concurrent_learners(spark, training):
    values = as_arrays(training.rows)[0]
    cores = spark.sparkContext.defaultParallelism
    (full_block,) = training.blocks(255).collect()
    sub_blocks = [
        Block(*(column[..., offset::16] for column in vars(full_block).values()))
        for offset in range(16)
    ]
    blocks_rdd = spark.sparkContext.parallelize(sub_blocks, 16)
    tree_iter = grow_trees(
        replace(training, blocks=lambda _: blocks_rdd),
        FAST_MODEL_SETTINGS["xgb"],
        max_teams=1,
    )

    def count_cached_partitions():
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        return cached_rdds[max(cached_rdds)].getNumPartitions()

    with ExitStack() as other_learners:
        for _ in range(cores):
            other_learners.enter_context(
                closing(BinnedRows(blocks_rdd, len(full_block.target), 1))
            )
        trees = [next(tree_iter), next(tree_iter)]
        assert count_cached_partitions() == 2
    trees.append(next(tree_iter))
    assert count_cached_partitions() == np.clip(cores, 2, 16)
    for tree, expected_tree in zip(
        [*trees, *tree_iter],
        grow_trees(training, FAST_MODEL_SETTINGS["xgb"]),
        strict=True,
    ):
        assert np.array_equal(
            tree.predict(build_routing_grid(values.T)),
            expected_tree.predict(build_routing_grid(values.T)),
        )


def test_partition_count_grows_sublinearly_until_task_size_limit():
    layouts = [
        layout(num_rows, 1000, cores=12, max_teams=4)
        for num_rows in (160_000, 1_600_000, 16_000_000, 160_000_000)
    ]
    assert layouts == [(3, 4), (6, 2), (12, 1), (40, 1)]


@pytest.mark.parametrize(
    ("count_rows", "row_share", "weight"),
    [(True, 1.0, 6), (True, 0.5, 900), (False, 0.8, 11)],
)
def test_bundled_features_take_fewer_passes_and_give_exact_histograms(
    count_rows, row_share, weight
):
    rng, num_rows = np.random.default_rng(0), 90_000
    mostly_missing = rng.integers(0, 256, num_rows) * (rng.random(num_rows) < 0.1)
    bins = np.array(
        [
            *(rng.integers(0, width, num_rows) for width in (256, 1, 3, 5)),
            mostly_missing,
        ],
        np.uint8,
    )
    assert [sorted(bundle.heads) for bundle in choose_bundles(bins)] == [[1, 2, 3, 4]]

    target = (rng.random(num_rows) < 0.1).astype(np.uint8)
    weights = np.array([1.0, weight])
    row_hashes = rng.integers(2**64, size=num_rows, dtype=np.uint64)
    sample_seed = np.uint64(1)
    block = Block(
        row_hashes, np.zeros(num_rows), target, bins, rng.normal(size=num_rows)
    )
    tree = Tree.of([Node(0, 99.0, right=2), Node(), Node()])
    features = [0, 1, 3, 4]
    widths = [256, 2, 5, 256]
    scan_request = histograms.ScanRequest(
        tree,
        [1, 2],
        np.array(features),
        np.array(widths),
        row_share,
        sample_seed,
        count_rows,
    )
    ((_, actual),) = histograms.tally(
        [scan_request], weights, iter([block, block.without_fold(0), block]), range(1)
    )
    for slot, node in enumerate(scan_request.open_nodes):
        rows = np.flatnonzero(
            block.draws(sample_seed, row_share) & (block.route(tree) == node)
        )
        stats = [
            *histograms._compute_derivatives(block, rows, weights),
            np.ones(len(rows)),
        ][: 2 + count_rows]
        for sums, stat in zip(actual[:, slot], stats, strict=True):
            reference = [
                np.bincount(column[rows], stat, width)
                for column, width in zip(bins[features], widths, strict=True)
            ]
            assert np.array_equal(sums, 2 * np.concatenate(reference))


@pytest.mark.parametrize("scores_per_task", [250, 10_000])
def test_validation_curve_matches_ranking_metrics_for_any_task_size(
    spark, training, monkeypatch, scores_per_task
):
    monkeypatch.setattr(validation_curve, "SCORES_PER_TASK", scores_per_task)
    monkeypatch.setattr(validation_curve, "MEASUREMENTS_PER_CHECKPOINT", 2)
    trees = [
        Tree.of([Node()]),
        *grow_trees(training, replace(FAST_MODEL_SETTINGS["xgb"], max_rounds=3)),
    ]
    values, target = as_arrays(training.validation)
    scores = np.cumsum(
        [tree.predict(build_routing_grid(values.T)) for tree in trees], axis=0
    )
    long_scores = {
        "model": np.repeat(range(4), len(target)),
        "score": scores.ravel(),
        "target": np.tile(target, 4),
    }
    expected = [
        row.roc_auc
        for row in sorted(
            ranking_metrics(make_dataframe(spark, long_scores), len(target)).collect()
        )
    ]
    with closing(
        validation_curve.ValidationEvaluator(training.validation, len(target))
    ) as evaluator:
        actual = [
            auc
            for batch in (trees[:2], trees[2:3], trees[3:])
            for auc in evaluator.auc_after_each(batch)
        ]
    assert actual == expected
    assert actual[0] == 0.5


def test_short_training_run_does_not_checkpoint_validation_rows(spark, training):
    training.blocks(255)
    checkpoints_before = storage.list_names(
        spark, spark.sparkContext.getCheckpointDir()
    )
    train_boosted(
        training, replace(FAST_MODEL_SETTINGS["xgb"], max_rounds=4, patience=1)
    )
    assert set(storage.list_names(spark, spark.sparkContext.getCheckpointDir())) <= set(
        checkpoints_before
    )


def test_scans_clean_up_shuffle_files(spark, training):
    def list_shuffle_files():
        files = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
        )
        return {
            name for name in files.mkString("\n").splitlines() if "/shuffle_" in name
        }

    blocks_rdd = spark.sparkContext.parallelize(training.blocks(255).collect() * 2, 2)
    files_before = list_shuffle_files()
    list(
        grow_trees(
            replace(training, blocks=lambda _: blocks_rdd),
            replace(FAST_MODEL_SETTINGS["xgb"], max_rounds=1),
        )
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before


@pytest.mark.parametrize("narrowing", [histograms.SUM_CODEC, SumCodec(1, np.uint8)])
def test_sum_codec_compresses_losslessly(narrowing):
    rng = np.random.default_rng(0)
    quantized_sums = rng.integers(1, 200, (2, 3, 999)) * (rng.random((2, 3, 999)) < 0.5)
    quantized_sums[1, 2, -4:] = 2**45 + 1, -(2**45) - 1, 256, -1
    sums = quantized_sums * narrowing.grain
    encoded = narrowing.narrow(sums)
    assert len(pickle.dumps(encoded)) < sums.nbytes / 3
    totals = dict(
        narrowing.added(
            [("a", encoded), ("b", narrowing.narrow(0 * sums)), ("a", encoded)]
        )
    )
    assert np.array_equal(totals["a"], 2 * sums)
    assert np.array_equal(totals["b"], 0 * sums)


def test_scan_workers_exclude_imported_modules_from_gc(training):
    def count_gc_tracked_modules(_, indices):
        return (
            (idx, np.array([sum(obj is vars(np) for obj in gc.get_objects())]))
            for idx in indices
        )

    with closing(
        BinnedRows(training.blocks(255), training.count("fit"), 1)
    ) as binned_rows:
        assert binned_rows.scan(
            1,
            count_gc_tracked_modules,
            lambda _, sums: int(sums[0]),
            SumCodec(1, np.uint8),
        ) == [0]


def test_forest_processes_blocks_without_retaining_them(training):
    (full_block,) = training.blocks(255).collect()
    block_refs = []

    def iter_blocks():
        for _ in range(10):
            assert sum(ref() is not None for ref in block_refs) <= 1
            block_refs.append(weakref.ref(block := replace(full_block)))
            yield block

    grower = forest._TreeGrower(
        forest.ForestSettings(row_share=1.0), np.ones(2), len(full_block.bins), 256
    )
    ((_, counts),) = grower.tally(
        [forest._PartialTree(0, Tree.of([Node()]), np.array([0]))],
        iter_blocks(),
        range(1),
    )
    assert counts.sum() == 10 * len(full_block.target) * grower.tried


def test_correlation_memory_does_not_grow_with_partition_size():
    values = np.random.default_rng(0).normal(size=(56, 10_000))
    batch = pa.record_batch(
        {
            str(idx): pa.array(column, mask=values[0] > 1)
            for idx, column in enumerate(values)
        }
    )

    def measure_peak_memory(batches):
        tracemalloc.start()
        try:
            row_count = sum(
                moments["rows"][0].as_py()
                for moments in correlation._compute_block_moments(iter(batches))
            )
            assert row_count == sum(
                len(input_batch) - input_batch[0].null_count for input_batch in batches
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert max(
        measure_peak_memory([batch] * 8),
        measure_peak_memory([pa.concat_batches([batch] * 8)]),
    ) < 1.3 * measure_peak_memory([batch] * 2)


def test_row_counts_are_flushed_only_when_a_node_reaches_capacity(monkeypatch):
    original_flush = histograms._Histograms._settled
    flush_calls = []
    monkeypatch.setattr(
        histograms._Histograms,
        "_settled",
        lambda self: flush_calls.append(self) or original_flush(self),
    )
    num_rows = 90_000
    bins = np.tile(np.arange(1, 4, dtype=np.uint8), (1, 30_000))
    block = Block(
        np.zeros(num_rows, np.uint64),
        np.zeros(num_rows),
        np.ones(num_rows, np.uint8),
        bins,
        np.full(num_rows, 0.3),
    )
    tree = Tree.of(
        [Node(0, 2.0, right=2), Node(), Node(0, 3.0, right=4), Node(), Node()]
    )
    scan_request = histograms.ScanRequest(
        tree, [1, 3, 4], np.array([0]), np.array([4]), 1.0, np.uint64(1), True
    )
    row_stats = np.append(
        histograms._compute_derivatives(block, np.array([0]), np.ones(2)), 1
    )
    for num_blocks, expected_flushes in ((3, 1), (9, 3)):
        flush_calls.clear()
        ((_, actual),) = histograms.tally(
            [scan_request], np.ones(2), iter([block] * num_blocks), range(1)
        )
        assert np.array_equal(
            actual, np.multiply.outer(num_blocks * 30_000 * row_stats, np.eye(4)[1:])
        )
        assert len(flush_calls) == expected_flushes


def make_random_tree(seed: int, num_leaves: int, num_features: int, thresholds) -> Tree:
    """Build a tree by repeatedly splitting a randomly chosen leaf."""
    rng, nodes = np.random.default_rng(seed), [Node(cover=1.0)]
    for _ in range(num_leaves - 1):
        leaf = rng.choice([idx for idx, node in enumerate(nodes) if node.right is None])
        split = (
            int(rng.integers(num_features)),
            float(rng.choice(thresholds)),
            bool(rng.integers(2)),
        )
        nodes[leaf] = Node(*split, right=len(nodes) + 1, cover=nodes[leaf].cover)
        nodes += [Node(cover=rng.uniform(1, 9), value=rng.normal()) for _ in range(2)]
    return Tree.of(nodes)


@pytest.mark.parametrize(("leaves", "width"), [(1, 256), (63, 256), (200, 700)])
def test_routing_binned_rows_uses_one_comparison_per_split(leaves, width):
    comparisons = []

    class SpyArray(np.ndarray):
        def __array_wrap__(self, result, *_):
            comparisons.extend([result] * (result.dtype == bool))
            return result.view(SpyArray)

    bins = (
        np.random.default_rng(0)
        .integers(0, width, (5, 9000))
        .astype(np.min_scalar_type(width - 1))
    )
    tree = make_random_tree(0, leaves, 5, [1, 2, 60, 128, 190, width - 1])
    zeros = np.zeros(9000)
    actual = Block(zeros, zeros, zeros, bins.view(SpyArray), zeros).route(tree)
    assert len(comparisons) == leaves - 1
    assert np.array_equal(
        actual, tree.route(build_routing_grid(np.where(bins == 0, np.nan, bins)))
    )


def test_scoring_small_trees_with_shared_ranks_matches_per_tree_predictions(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    thresholds = np.append(
        rng.normal(size=400), [np.nan, np.inf, -np.inf, 0.0, -0.0, 5e-324] * 9
    )
    trees = [
        make_random_tree(seed, leaves, 3, thresholds)
        for seed, leaves in enumerate([1, 2, 128, 129, *[63] * 30])
    ]
    grid = build_routing_grid(rng.choice(thresholds, (3, 5000)))
    expected = sum(tree.predict(grid) for tree in trees)
    original_route = Tree.route
    routed_tree_sizes = []
    monkeypatch.setattr(
        Tree,
        "route",
        lambda tree, rows: routed_tree_sizes.append(len(tree.right))
        or original_route(tree, rows),
    )
    assert np.array_equal(sum_leaf_values(trees, grid), expected)
    assert routed_tree_sizes == [1, 257]


def test_forest_processes_rows_in_chunks_without_changing_counts(training, monkeypatch):
    (full_block,) = training.blocks(255).collect()
    grower = forest._TreeGrower(
        forest.ForestSettings(), np.ones(2), len(full_block.bins), 256
    )
    partial_tree = forest._PartialTree(
        0, Tree.of([Node(1, 99.0, right=2), Node(), Node()]), np.array([2])
    )
    ((_, expected),) = grower.tally([partial_tree], iter([full_block]), range(1))
    original_draws, chunk_sizes = Block.draws, []
    monkeypatch.setattr(
        Block,
        "draws",
        lambda self, *args: chunk_sizes.append(len(self.target))
        or original_draws(self, *args),
    )
    monkeypatch.setattr(forest, "ROWS_PER_PIECE", 700)
    ((_, counts),) = grower.tally([partial_tree], iter([full_block]), range(1))
    assert chunk_sizes == [700, 700, 700, 300]
    assert expected.any()
    assert np.array_equal(counts, expected)


@pytest.fixture
def scored_rows(spark, monkeypatch):
    """Return an accumulator that counts the rows scored by boosted models across tasks."""
    counter = spark.sparkContext.accumulator(0)
    original_probability = BoostedModel.probability

    @arrow_udf("double")
    def count_scores(scores: pa.Array) -> pa.Array:
        counter.add(len(scores))
        return scores

    monkeypatch.setattr(
        BoostedModel,
        "probability",
        lambda *args: count_scores(original_probability(*args)),
    )
    return counter


def test_validation_scores_compress_losslessly_for_shuffle():
    scores = np.append(
        np.random.default_rng(0).normal(size=9996), [-np.inf, -5e-324, 0.0, np.inf]
    )
    batch = validation_curve._Batch(
        np.zeros(len(scores)), np.empty((0, len(scores))), scores[None]
    )
    ((_, runs),) = validation_curve._iter_score_runs(batch, np.empty((1, 0)))
    assert len(pa.compress(pickle.dumps(runs), "lz4")) < 0.8 * scores.nbytes
    assert [run.scores().tobytes() for run in runs] == [np.sort(scores).tobytes(), b""]


@pytest.mark.parametrize("leaves", [16, 300])
def test_shapley_groups_adjacent_leaves_and_is_independent_of_batch_size(
    leaves, monkeypatch
):
    rng = np.random.default_rng(0)
    tree = make_random_tree(1, leaves, 9, [-0.5, 0.0, 0.5])
    grid = build_routing_grid(
        np.where(rng.random((9, 3000)) < 0.1, np.nan, rng.normal(size=(9, 3000)))
    )
    small_batch_values = shapley.compute_shapley_values([tree], grid[..., :5])
    original_parts, case_counts = shapley._parts, []

    def spy_on_parts(tree, paths, goes_left):
        case_counts.extend(
            len(goes_left[0])
            for path in paths
            if len(path) - 1 <= shapley.MAX_GROUP_TESTS
        )
        return original_parts(tree, paths, goes_left)

    monkeypatch.setattr(shapley, "_parts", spy_on_parts)
    actual = shapley.compute_shapley_values([tree], grid)
    assert max(case_counts) <= 2**shapley.MAX_GROUP_TESTS
    assert np.array_equal(actual[:, :5], small_batch_values)
    assert actual.sum(axis=0) + shapley.compute_expected_value([tree]) == pytest.approx(
        tree.predict(grid), abs=1e-10
    )


@pytest.mark.parametrize("max_bins", [255, 600])
def test_training_rows_are_shuffled_as_bins_instead_of_values(
    training, monkeypatch, max_bins
):
    bins = training.bins(max_bins)
    original_repartition = type(training.fit).repartition
    shuffled_dfs = []
    monkeypatch.setattr(
        type(training.fit),
        "repartition",
        lambda *args: shuffled_dfs.append(args[0]) or original_repartition(*args),
    )
    (block,) = build_packed_blocks(training.fit, training.count("fit"), bins).collect()
    values, target = as_arrays(training.fit)
    assert shuffled_dfs[0].toArrow().nbytes < 0.6 * values.nbytes
    actual = np.vstack([block.target, block.bins])
    expected = np.vstack([target, bins.assign(values.T)])
    assert sorted(actual.T.tolist()) == sorted(expected.T.tolist())


def test_low_cardinality_values_are_collected_in_one_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    low_cardinality = "if(id = 7, 9, id % 3)"
    low_cardinality_per_task = "id div 50"
    high_cardinality_in_one_task = "if(id < 100, id, 0)"
    special_values = "element_at(array(null, double('nan'), double('inf'), 0D, -0D), int(id % 5) + 1)"
    features_expr = f"array({low_cardinality}, {low_cardinality_per_task}, {high_cardinality_in_one_task}, {special_values}, null) AS feature_values"
    df = spark.range(400, numPartitions=4).selectExpr(features_expr)
    ship_package(spark)
    actual = _collect_low_cardinality_values(df.mapInArrow(count_rows, df.schema), 4)
    assert {feature_idx: sorted(values) for feature_idx, values in actual.items()} == {
        0: [0, 1, 2, 9],
        3: [0],
    }
    assert rows_read.value == 400
