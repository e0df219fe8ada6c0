"""CLI with one subcommand per operator, reading a Parquet document table and writing a new one."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cliplake.llm.decontamination import TilingConfig, drop_contaminated
from cliplake.llm.licenses import scan_licenses
from cliplake.llm.mixing import MixtureConfig, mix
from cliplake.llm.personal_data import find_personal_data
from cliplake.llm.quality import QualityRules, drop_low_quality
from cliplake.llm.sharding import ShardTree, assign_shards
from cliplake.llm.simhash import drop_near_duplicates
from cliplake.llm.substrings import remove_repeated_passages
from cliplake.llm.toxicity import fit_toxicity
from cliplake.llm.warc import normalise_archives
from cliplake.session import build_session
from cliplake.storage import scratch_scope


def _parse_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_numeric_option(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: {default})",
    }


_COMMANDS: dict[str, tuple[str, dict[str, dict]]] = {
    "quality": (
        "Drop documents that are too short or repeat themselves.",
        {
            "--min-words": _build_numeric_option(
                QualityRules.min_words, "words that a document needs"
            )
        },
    ),
    "near-dedup": (
        "Keep one document of each group of copies and near copies.",
        {
            "--max-distance": _build_numeric_option(
                3, "bits in which linked fingerprints may differ"
            )
        },
    ),
    "passages": (
        "Add kept_text: the text without passages that an earlier document holds.",
        {
            "--window": _build_numeric_option(
                50, "words in the shortest passage that is cut"
            )
        },
    ),
    "decontaminate": (
        "Drop documents that leak a benchmark item.",
        {
            "--benchmark": {
                "required": True,
                "help": "Parquet table of item_id and text",
            },
            "--min-coverage": _build_numeric_option(
                TilingConfig.min_coverage, "share of an item that is a leak"
            ),
        },
    ),
    "toxicity": (
        "Add each document's chance of being toxic, and a verdict.",
        {
            "--labels": {
                "required": True,
                "help": "Parquet table of doc_id and toxic (0 or 1)",
            },
            "--threshold": _build_numeric_option(
                0.7, "least score of a toxic document"
            ),
        },
    ),
    "personal-data": ("Add the spans that hold personal data.", {}),
    "licenses": ("Add the licences and rights notices that each document names.", {}),
    "mix": (
        "Repeat or leave out documents until each source has its share of words.",
        {
            "--weights": {
                "type": _parse_weight,
                "nargs": "+",
                "required": True,
                "metavar": "SOURCE=N",
            },
            "--budget": _build_numeric_option(
                MixtureConfig.budget, "words to take, as a multiple of all words"
            ),
            "--max-epochs": _build_numeric_option(
                MixtureConfig.max_epochs, "times that a source may be taken"
            ),
        },
    ),
    "shard": (
        "Write a folder per shard, with each document's slot in it.",
        {
            "--tree": {
                "type": int,
                "nargs": 3,
                "required": True,
                "metavar": ("REGIONS", "RACKS_PER_REGION", "SHARDS_PER_RACK"),
            }
        },
    ),
    "warc": (
        "Rewrite a folder of gzipped archives with a member per record and an index.",
        {},
    ),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the subcommand and its options."""
    parser = ArgumentParser(
        prog="cliplake.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (description, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("source", help="where the input lies")
        subparser.add_argument("target", help="a new folder for the result")
        for option, kwargs in options.items():
            subparser.add_argument(option, **kwargs)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a subcommand, then clean up its scratch tables."""
    with scratch_scope(spark):
        if args.command == "warc":
            report_df = normalise_archives(spark, args.source, args.target)
            report_df.write.mode("append").parquet(f"{args.target}/report")
        elif args.command == "shard":
            sharded_df = assign_shards(
                spark.read.parquet(args.source), ShardTree.regular(*args.tree)
            )
            sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
            sorted_df.write.partitionBy("shard").parquet(args.target)
        else:
            _apply_command(spark.read.parquet(args.source), args).write.parquet(
                args.target
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = parse_arguments(argv)
    run(build_session(f"cliplake.llm {args.command}"), args)


def _apply_command(docs_df: DataFrame, args: Namespace) -> DataFrame:
    read_parquet = docs_df.sparkSession.read.parquet
    match args.command:
        case "quality":
            return drop_low_quality(docs_df, QualityRules(min_words=args.min_words))
        case "near-dedup":
            return drop_near_duplicates(docs_df, max_distance=args.max_distance)
        case "passages":
            return remove_repeated_passages(docs_df, args.window)
        case "decontaminate":
            tiling_config = TilingConfig(min_coverage=args.min_coverage)
            return drop_contaminated(
                docs_df, read_parquet(args.benchmark), tiling_config
            )
        case "toxicity":
            return fit_toxicity(docs_df, read_parquet(args.labels)).score(
                docs_df, args.threshold
            )
        case "personal-data":
            return find_personal_data(docs_df)
        case "licenses":
            return scan_licenses(docs_df)
        case "mix":
            return mix(
                docs_df, MixtureConfig(dict(args.weights), args.budget, args.max_epochs)
            )
    raise ValueError(f"No such command: {args.command}")
