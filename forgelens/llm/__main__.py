"""Run a corpus operator with Parquet input and output. See ``python -m forgelens.llm --help``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from forgelens.llm import url_filter
from forgelens.llm.decontamination import MatchSettings, drop_contaminated
from forgelens.llm.exact_dedup import drop_exact_duplicates
from forgelens.llm.language_id import predict_language, train_identifier
from forgelens.llm.mixing import MixtureSettings, mix_sources
from forgelens.llm.near_dedup import SimilaritySettings, drop_near_duplicates
from forgelens.llm.personal_data import find_personal_data
from forgelens.llm.reply_trees import format_reply_trees
from forgelens.llm.substring_dedup import remove_repeated_windows
from forgelens.llm.suffix_dedup import remove_repeated_bytes
from forgelens.session import build_session, temporary_steps

Job = Callable[[DataFrame, Namespace], DataFrame]


def _identify_language(docs: DataFrame, args: Namespace) -> DataFrame:
    classifier = train_identifier(docs.sparkSession.read.parquet(args.labelled))
    return docs.withColumn("language", predict_language(docs.sparkSession, classifier))


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    return drop_contaminated(
        docs,
        docs.sparkSession.read.parquet(args.benchmark),
        MatchSettings(error_rate=args.error_rate),
    )


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    weights_df = docs.sparkSession.read.parquet(args.weights)
    return mix_sources(
        docs, weights_df, MixtureSettings(args.volume, args.max_epochs, args.seed)
    )


def _filter_urls(pages: DataFrame, args: Namespace) -> DataFrame:
    sites_df, patterns_df = (
        pages.sparkSession.read.parquet(path) for path in (args.sites, args.patterns)
    )
    return url_filter.classify_urls(
        pages,
        url_filter.compile_site_rules(sites_df).union(
            url_filter.compile_pattern_rules(patterns_df)
        ),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m forgelens.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")

    def add_command(name: str, summary: str, job: Job, **options: str | float) -> None:
        """Add a subcommand. Numeric options are defaults; string options list a required Parquet table's columns."""
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("source", help="the Parquet table to read")
        subparser.add_argument(
            "target", help="the folder to write, which must not exist"
        )
        subparser.set_defaults(job=job)
        for option, value in options.items():
            flag = "--" + option.replace("_", "-")
            if isinstance(value, str):
                subparser.add_argument(
                    flag, required=True, help=f"a Parquet table of {value}"
                )
            else:
                subparser.add_argument(
                    flag, type=type(value), default=value, help="default: %(default)s"
                )

    add_command(
        "personal-data",
        "List the spans of personal data.",
        lambda docs, _: find_personal_data(docs),
    )
    add_command(
        "language",
        "Add each text's language.",
        _identify_language,
        labelled="text and lang",
    )
    add_command(
        "exact-dedup",
        "Keep one copy of each text.",
        lambda docs, _: drop_exact_duplicates(docs),
    )
    add_command(
        "near-dedup",
        "Keep one document of each group of near copies.",
        lambda docs, args: drop_near_duplicates(
            docs, SimilaritySettings(args.words, args.threshold)
        ),
        words=SimilaritySettings.words_per_shingle,
        threshold=SimilaritySettings.threshold,
    )
    add_command(
        "substring-dedup",
        "Remove the word sequences of earlier documents.",
        lambda docs, args: remove_repeated_windows(docs, args.words),
        words=13,
    )
    add_command(
        "suffix-dedup",
        "Remove all repeated byte strings.",
        lambda docs, args: remove_repeated_bytes(docs, args.bytes),
        bytes=200,
    )
    add_command(
        "decontaminate",
        "Drop the documents that hold benchmark passages.",
        _decontaminate,
        benchmark="item_id and text",
        error_rate=MatchSettings.error_rate,
    )
    add_command(
        "mix",
        "Mix the sources to target weights.",
        _mix,
        weights="source and weight",
        **vars(MixtureSettings()),
    )
    add_command(
        "chat",
        "Format the best branches of reply trees.",
        lambda messages, args: format_reply_trees(messages, args.branches),
        branches=1,
    )
    add_command(
        "urls",
        "Allow or block each page.",
        _filter_urls,
        sites="host, path and verdict",
        patterns="pattern and verdict",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected operator."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    with temporary_steps(spark):
        args.job(spark.read.parquet(args.source), args).write.parquet(args.target)


if __name__ == "__main__":
    main()
