"""Run a corpus query over a folder of tables and write its result as Parquet."""

from argparse import ArgumentParser

from faretrail.llm.queries import QUERIES
from faretrail.session import build_session


def main() -> None:
    parser = ArgumentParser(prog="python -m faretrail.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents, labels, embeddings and pages",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result; it must not exist yet"
    )
    args = parser.parse_args()
    QUERIES[args.name](build_session("corpus"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
