"""Command-line interface. Run ``python -m specimill``, or pass ``__main__.py`` to spark-submit."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from specimill.facets import standard
from specimill.facets.base import Facet
from specimill.facets.basic import standard_vocabularies
from specimill.lookups.countries import CountryLookup
from specimill.lookups.names import NameLookup
from specimill.operators.identity import DEDUP_POLICIES
from specimill.plans.archive_to_index import Destination, archive_to_index
from specimill.plans.collection import CollectionIngest
from specimill.plans.mirror import SearchMirror
from specimill.queries.catalog import all_queries
from specimill.runtime import files
from specimill.runtime.session import get_or_create_session
from specimill.runtime.workspace import new_work_path
from specimill.sinks.batches import BatchLimits
from specimill.sinks.bulk import PayloadFolder
from specimill.sinks.search import SearchError, SearchHosts
from specimill.sinks.table import FILE_LIMITS, IndexExistsError, KeyedTable, TableFolder
from specimill.sinks.versions import ConcurrentWriteError
from specimill.sources.archives import BrokenArchiveError

_EXPECTED_ERRORS = (
    BrokenArchiveError,
    FileNotFoundError,
    IndexExistsError,
    ConcurrentWriteError,
    SearchError,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"specimill: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="specimill")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--index", default="occurrence", help="name of the index")
    common.add_argument("--staging", help="shared folder to unpack zips in")
    common.add_argument(
        "--vocabularies", help="Parquet table that replaces the standard ones"
    )
    common.add_argument(
        "--boundaries", help="Parquet table of countries; adds the location facet"
    )
    common.add_argument(
        "--backbone", help="Parquet table of taxa; adds the taxon facet"
    )
    common.add_argument(
        "--measurements", action="store_true", help="adds the measurements facet"
    )

    index = subparsers.add_parser("index", parents=[common], help="index one archive")
    index.add_argument("archive", help="a folder or a zip")
    _add_destination_args(index, tables=True)
    index.add_argument(
        "--buckets", type=int, default=1, help="for a large table, about one per GB"
    )
    index.add_argument(
        "--duplicates", choices=DEDUP_POLICIES, default="drop_conflicting"
    )
    index.set_defaults(run=_run_index)

    ingest = subparsers.add_parser(
        "ingest", parents=[common], help="index many archives, resumably"
    )
    ingest.add_argument("archives", help="a folder of folders and zips")
    ingest.add_argument("--tables", required=True, help="folder to keep the index in")
    ingest.set_defaults(run=_run_ingest)

    sync = subparsers.add_parser(
        "sync", help="send a stored index's changes to a search index"
    )
    sync.add_argument("table", help="folder of an index that is kept as a keyed table")
    sync.add_argument("--index", default="occurrence", help="name of the search index")
    sync.add_argument(
        "--follower", help="name of this copy, if several have one index name"
    )
    _add_destination_args(sync, tables=False)
    sync.set_defaults(run=_run_sync)

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="new Parquet folder for the result; else a few rows are shown"
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _add_destination_args(parser: argparse.ArgumentParser, tables: bool) -> None:
    destination = parser.add_mutually_exclusive_group(required=True)
    if tables:
        destination.add_argument(
            "--tables", help="folder to keep the index in as a keyed table"
        )
    destination.add_argument("--payloads", help="folder to write bulk payload files to")
    destination.add_argument("--hosts", nargs="+", help="base URLs of search hosts")
    parser.add_argument(
        "--doc-type", help="document type, for search hosts that need one"
    )
    parser.add_argument(
        "--definition", help="JSON file of index settings and mappings, for hosts"
    )
    parser.add_argument("--batch-documents", type=int, help="most documents in a batch")
    parser.add_argument(
        "--batch-bytes", type=int, help="most document bytes in a batch"
    )


def _run_index(args: argparse.Namespace) -> None:
    spark = get_or_create_session()
    archive_to_index(
        spark,
        args.archive,
        args.staging or new_work_path(spark, "staging"),
        _build_destination(spark, args),
        args.index,
        _build_facets(spark, args),
        _limits(args, FILE_LIMITS if args.tables else BatchLimits()),
        args.duplicates,
    )


def _run_ingest(args: argparse.Namespace) -> None:
    spark = get_or_create_session()
    staging = args.staging or new_work_path(spark, "staging")
    facets = _build_facets(spark, args)
    job = CollectionIngest(
        spark, args.archives, staging, args.tables, args.index, facets
    )
    job.run()
    job.finished().groupBy("status").count().sort("status").show()


def _run_sync(args: argparse.Namespace) -> None:
    spark = get_or_create_session()
    limits = _limits(args, BatchLimits())
    table = KeyedTable.open(spark, args.table)
    destination = _build_destination(spark, args)
    version = SearchMirror(
        table, destination, args.index, limits, args.follower
    ).catch_up()
    print(f"{args.index} is at version {version}")


def _run_query(args: argparse.Namespace) -> None:
    result = all_queries()[args.name](get_or_create_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _limits(args: argparse.Namespace, defaults: BatchLimits) -> BatchLimits:
    return BatchLimits(
        (
            defaults.max_documents
            if args.batch_documents is None
            else args.batch_documents
        ),
        defaults.max_bytes if args.batch_bytes is None else args.batch_bytes,
    )


def _build_destination(spark: SparkSession, args: argparse.Namespace) -> Destination:
    if args.hosts:
        definition = args.definition and files.read_bytes(args.definition).decode()
        return SearchHosts(tuple(args.hosts), args.doc_type, definition)
    if args.payloads:
        return PayloadFolder(args.payloads, args.doc_type)
    return TableFolder(spark, args.tables, args.buckets)


def _build_facets(spark: SparkSession, args: argparse.Namespace) -> list[Facet]:
    read_parquet = spark.read.parquet
    vocabularies = (
        read_parquet(args.vocabularies)
        if args.vocabularies
        else standard_vocabularies(spark)
    )
    facets = standard.core_facets(vocabularies)
    if args.boundaries:
        facets.append(
            standard.location_facet(CountryLookup.of(read_parquet(args.boundaries)))
        )
    if args.backbone:
        facets.append(standard.taxon_facet(NameLookup.of(read_parquet(args.backbone))))
    if args.measurements:
        facets.append(standard.MEASUREMENTS_FACET)
    return facets
