"""CLI for running scheduled jobs and inspecting results: ``python -m dewline --help``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from dewline.errors import DoubleCountError, NoDataError
from dewline.plans import alerts, exchange, scheduled, service, training, weather
from dewline.queries.catalog import all_queries
from dewline.session import build_session, materialize, scratch_scope
from dewline.sources import topic
from dewline.sources.database import Database
from dewline.sources.database_tables import ClimateTables
from dewline.sources.dataset import BYTES_PER_BATCH, Dataset
from dewline.sources.store import Store
from dewline.sources.tables import CURRENT_WEATHER, MART
from dewline.sources.weather_service import HttpService, SavedReplies, WeatherService
from dewline.streaming.runner import AVAILABLE_NOW

Options = argparse.Namespace


def _parse_start_position(text: str) -> topic.Position:
    is_offset_spec = text in ("earliest", "latest") or text.startswith("{")
    return text if is_offset_spec else datetime.fromisoformat(text)


_CLI_ARGUMENTS = {
    "--data": {"help": "folder of input tables"},
    "--store": {"help": "folder for written tables, models and checkpoints"},
    "--as-of": {"type": datetime.fromisoformat, "help": "time of the run"},
    "--output": {
        "help": "new folder for the result as Parquet; without it a few rows show"
    },
    "--score-from": {"choices": ["lag", "latest"], "default": "lag"},
    "--stored-mart": {"action": "store_true", "help": "read the mart from the store"},
    "--stored-weather": {
        "action": "store_true",
        "help": "use the weather that the store holds",
    },
    "--weather-url": {
        "help": "forecast API; without it the replies saved in --data are used"
    },
    "--jdbc-url": {"help": "SQL database that holds the mart and the raw table"},
    "--jdbc-properties": {"type": Path, "help": "JSON file with user and password"},
    "--text-type": {"help": "column type for strings, if the default is a CLOB"},
    "--layout": {
        "type": json.loads,
        "default": {},
        "help": "ClimateTables fields as JSON",
    },
    "--brokers": {"help": "Kafka servers; without them the topic is read from --data"},
    "--topic": {"default": topic.TOPIC, "help": "name of the Kafka topic"},
    "--start": {
        "type": _parse_start_position,
        "default": "earliest",
        "help": "where a new stream begins: earliest, latest, a time of arrival or JSON offsets",
    },
    "--only-site": {
        "type": int,
        "help": "the site of all messages, whatever their keys",
    },
    "--messages-per-batch": {"type": int, "default": topic.MESSAGES_PER_BATCH},
    "--bytes-per-batch": {"type": int, "default": BYTES_PER_BATCH},
    "--refresh-seconds": {"type": float, "default": 60},
    "--once": {"action": "store_true", "help": "stop after catching up"},
}
_DATABASE_FLAGS = "--jdbc-url --jdbc-properties --text-type --layout"
_MART_FLAGS = f"--stored-mart {_DATABASE_FLAGS}"
_TOPIC_FLAGS = (
    "--brokers --topic --start --only-site --messages-per-batch --bytes-per-batch"
)


def _open_dataset(options: Options) -> Dataset:
    if not options.data:
        sys.exit("With these options the command needs --data.")
    return Dataset(build_session(), options.data)


def _open_store(options: Options) -> Store:
    return Store(build_session(), options.store)


def _open_climate_tables(options: Options) -> ClimateTables:
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    database = Database(
        build_session(), options.jdbc_url, properties, text_type=options.text_type
    )
    return ClimateTables(database, **options.layout)


def _load_mart(options: Options) -> DataFrame:
    if options.jdbc_url:
        return materialize(_open_climate_tables(options).read_mart())
    return (
        _open_store(options).read(MART)
        if options.stored_mart
        else _open_dataset(options).mart
    )


def _load_weather_responses(options: Options) -> DataFrame:
    if options.stored_weather:
        return _open_store(options).read(CURRENT_WEATHER)
    return _open_dataset(options).responses


def _build_weather_service(options: Options) -> WeatherService:
    if options.weather_url:
        return HttpService(options.weather_url)
    return SavedReplies(_open_dataset(options).responses)


def _read_topic(options: Options) -> DataFrame:
    start = options.start
    if options.brokers:
        # A database without site ids is single-site, so assign all messages to it regardless of key.
        only_site = vars(options).get("layout", {}).get("only_site", options.only_site)
        batch_size = options.messages_per_batch
        kafka_options = topic.source_options(
            options.brokers, options.topic, start, batch_size
        )
        messages = topic.subscribe(build_session(), kafka_options, only_site)
    elif start == "earliest" or isinstance(start, datetime):
        messages = _open_dataset(options).stream(
            "raw_sensor_events", options.bytes_per_batch
        )
    else:
        sys.exit("Without --brokers, --start must be earliest or a time.")
    return topic.from_time(messages, start) if isinstance(start, datetime) else messages


def _list_queries(options: Options) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:28} {inspect.getdoc(query)}")


def _run_query(options: Options) -> DataFrame:
    """Run a predefined query."""
    query = all_queries()[options.name]
    optional_args = {
        "as_of": options.as_of,
        "store": options.store and _open_store(options),
    }
    kwargs = {name: value for name, value in optional_args.items() if value}
    if unsupported := kwargs.keys() - inspect.signature(query).parameters.keys():
        sys.exit(
            f"The query {options.name} takes no {' and no '.join(sorted(unsupported))}."
        )
    return query(build_session(), options.data, **kwargs)


def _forecast(options: Options) -> DataFrame:
    """Run the scheduled next-step forecast and add it to the store's log."""
    return scheduled.run(
        _open_store(options), _load_mart(options), options.as_of, options.score_from
    )


def _evaluate(options: Options) -> DataFrame:
    """Fetch the weather, train the one-hour model and report its holdout error per site."""
    source = None if options.stored_weather else _build_weather_service(options)
    locations = _open_dataset(options).locations
    return training.fetch_and_train(
        _open_store(options), _load_mart(options), locations, source
    )


def _train(options: Options) -> None:
    """Train the one-hour temperature model and save it in the store."""
    training.train_and_save(
        _open_store(options),
        _load_mart(options),
        _load_weather_responses(options),
        options.as_of,
    )


def _predict(options: Options) -> DataFrame:
    """Forecast the next hour for each site with the latest saved model."""
    return training.forecast_with_saved_model(
        _open_store(options), _load_mart(options), _load_weather_responses(options)
    )


def _alerts(options: Options) -> DataFrame:
    """Forecast every room and store the alerts."""
    return alerts.run(
        _open_store(options),
        _load_mart(options),
        _open_dataset(options).rooms,
        _load_weather_responses(options),
    )


def _fetch_weather(options: Options) -> DataFrame:
    """Fetch the weather for every location and write it to the store."""
    return weather.fetch_all(
        _open_store(options),
        _open_dataset(options).locations,
        _build_weather_service(options),
    )


def _import_weather(options: Options) -> DataFrame:
    """Load weather responses from JSON files into the store, quarantining invalid records."""
    return weather.import_archive(_open_store(options), options.archive)


def _ingest_sql(options: Options) -> None:
    """Stream the topic's messages into the raw table of a SQL database."""
    trigger = (
        AVAILABLE_NOW if options.once else timedelta(seconds=options.refresh_seconds)
    )
    exchange.ingest(
        _open_store(options),
        _read_topic(options),
        _open_climate_tables(options),
        every=trigger,
    )


def _ingest_and_forecast_sql(options: Options) -> DataFrame:
    """Ingest pending messages into a SQL database and run the scheduled forecast on its mart."""
    return exchange.run(
        _open_store(options),
        _read_topic(options),
        _open_climate_tables(options),
        options.as_of,
    )


def _serve(options: Options) -> None:
    """Run ingestion, mart refresh, weather refresh, retraining and alerts together."""
    dataset = _open_dataset(options)
    store = _open_store(options)
    service.import_history(store, dataset)
    app = service.Service(
        store, _read_topic(options), dataset, _build_weather_service(options)
    )
    if options.once:
        app.catch_up()
    else:
        app.start(timedelta(seconds=options.refresh_seconds))
        dataset.spark.streams.awaitAnyTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dewline", description="Room-climate analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, required: str, optional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in dict.fromkeys(f"{required} {optional}".split()):
            subparser.add_argument(
                flag, required=flag in required.split(), **_CLI_ARGUMENTS[flag]
            )
        return subparser

    add_command("list", _list_queries, "", "")
    query_parser = add_command(
        "query", _run_query, "--data", "--as-of --store --output"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    add_command(
        "forecast",
        _forecast,
        "--store --as-of",
        f"--data {_MART_FLAGS} --score-from --output",
    )
    input_flags = f"--data {_MART_FLAGS} --stored-weather"
    add_command(
        "evaluate", _evaluate, "--data --store", f"{input_flags} --weather-url --output"
    )
    add_command("train", _train, "--store --as-of", input_flags)
    add_command("predict", _predict, "--store", f"{input_flags} --output")
    add_command("alerts", _alerts, "--data --store", f"{input_flags} --output")
    add_command(
        "fetch-weather", _fetch_weather, "--data --store", "--weather-url --output"
    )
    import_parser = add_command(
        "import-weather", _import_weather, "--store", "--output"
    )
    import_parser.add_argument(
        "archive", help="folder of JSON files with one response per line"
    )
    sql_flags = f"--data {_TOPIC_FLAGS} {_DATABASE_FLAGS}"
    trigger_flags = "--refresh-seconds --once"
    add_command(
        "ingest-sql", _ingest_sql, "--store --jdbc-url", f"{sql_flags} {trigger_flags}"
    )
    add_command(
        "exchange",
        _ingest_and_forecast_sql,
        "--store --jdbc-url --as-of",
        f"{sql_flags} --output",
    )
    add_command(
        "serve",
        _serve,
        "--data --store",
        f"{_TOPIC_FLAGS} --weather-url {trigger_flags}",
    )
    return parser


def _run_command(options: Options) -> None:
    result = options.run(options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its intermediate tables.

    Exits with an error message and a non-zero status if a job has no data or would double-count.
    """
    options = _build_parser().parse_args(argv)
    if options.run is _list_queries:
        return _list_queries(options)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dewline").setLevel(logging.INFO)
    try:
        with scratch_scope(build_session()):
            _run_command(options)
    except (NoDataError, DoubleCountError) as error:
        sys.exit(str(error))
