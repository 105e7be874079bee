from starshelf import cli
from starshelf.llm import queries

if __name__ == "__main__":
    cli.main(
        parser=cli.build_parser(
            cli.discover_jobs(queries),
            "starshelf.llm",
            "Prepare a text corpus for training.",
        )
    )
