"""Test the CLI end to end, from CSV files to the warehouse. All input files are synthetic."""

import pytest

from reelmark import schemas
from reelmark.cli import main
from reelmark.plans.repairs import RepairRefusedError
from tests.support import at, to_epoch_seconds, get_file_mtimes, rows_of

FILES = {
    "movies": [
        "item_id,movie_title,release_date,IMDb_URL,primary_genre",
        '1,"Dust, ""Again""",1972-03-24,link/1,sci-fi',
        "2,NaN,1980-01-01,link/2,drama",
        "3,Sequel,2-Jan-1998,link/3,drama",
    ],
    "users": [
        "user_id,age,gender,occupation,zip_code,channel",
        "1.0,34.0,f,x-ray technician,02139,web",
        ",20,M,cook,10001,web",
    ],
    "ratings": [
        "timestamp,user_id,item_id,rating",
        f"{to_epoch_seconds('1997-01-01')},1,1,4.5",
        f"{to_epoch_seconds('1997-01-02')},1,,3",
        f"{to_epoch_seconds('1997-10-01')},1,3,2",
        f"{to_epoch_seconds('1998-02-01')},1,3,1",
    ],
}


@pytest.fixture
def sources(tmp_path):
    args = []
    for name, lines in FILES.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
        args += ["--source", name, f"{tmp_path}/{name}.csv"]
    return args


@pytest.fixture
def run(lake):
    return lambda command, *args: main([command, "--lake", lake.root, *args])


def stored_ratings(lake):
    return [
        rating for _, rating in rows_of(lake.gold_ratings.read(), "rated_at", "rating")
    ]


def test_initial_load_then_incremental_load_per_layer(lake, run, sources, capsys):
    assert run("weekly", *sources, "--end", "1997-09-28") == 0
    assert "gold\tratings\tloaded\t1" in capsys.readouterr().out
    movies = rows_of(lake.gold_movies.read(), "movie_title", "primary_genre")
    assert movies == [('Dust, "Again"', "Sci-Fi")]
    users = rows_of(lake.gold_users.read(), *schemas.USERS.names)
    assert users == [(1, "F", 34, "X-Ray Technician", "02139")]

    assert run("silver", "--end", "1998-01-04", "--advance-cutoff") == 0
    assert run("gold", "--end", "1998-01-04") == 0
    assert rows_of(lake.gold_movies.read(), "item_id") == [(1,), (3,)]
    assert stored_ratings(lake) == [4.5, 2.0]
    assert run("status") == 0
    assert "ratings|1997-10-01 00:00:00" in capsys.readouterr().out


def test_backfill_and_repair_commands(lake, run, sources):
    assert run("bronze", *sources) == 0
    assert run("backfill", "--end", "1997-10-05") == 0
    assert run("catch-up", "--end", "1998-03-01") == 0
    for month in ("1997-01", "1997-10"):
        lake.gold_ratings.empty_month(month)
    assert run("restate", "--month", "1997-10") == 0
    assert stored_ratings(lake) == [2.0, 1.0]
    assert run("correct") == 0
    assert stored_ratings(lake) == [4.5, 2.0, 1.0]


def test_unreadable_source_fails_command_but_others_are_ingested(
    lake, run, sources, tmp_path
):
    assert (
        run("bronze", *sources[:3], "--source", "users", f"{tmp_path}/absent.csv") == 1
    )
    assert lake.bronze("movies").exists()


def test_stream_command_loads_ratings(lake, run, frame, tmp_path):
    incoming_df = frame([(1, 1, 4.0, 0, at("1998-01-01"))], schemas.RECEIVED_RATINGS)
    incoming_df.write.parquet(f"{tmp_path}/inbox")
    path_args = [
        "--inbox",
        f"{tmp_path}/inbox",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    assert run("stream", "--layer", "gold", *path_args) == 0
    assert stored_ratings(lake) == [4.0]


def test_maintenance_prints_expired_folders_and_deletes_nothing(
    lake, run, frame, capsys
):
    for day in (1, 2):
        lake.gold_ratings.append(
            frame([(1, 1, 4.0, at(f"1998-01-0{day}"))], schemas.RATINGS)
        )
        lake.gold_movies.replace(lake.gold_movies.read())
    mtimes_before = get_file_mtimes(lake.root)
    assert run("maintain", "--keep", "1") == 0
    assert (stored_ratings(lake), len(lake.gold_ratings.read().inputFiles())) == (
        [4.0, 4.0],
        1,
    )
    expired = capsys.readouterr().out.split()
    assert expired == [
        f"{lake.gold_movies.path}/v00000001",
        *lake.gold_ratings.superseded(),
    ]
    assert get_file_mtimes(lake.root).items() > mtimes_before.items()


@pytest.fixture
def land_ratings(run, tmp_path):
    """Ingest a CSV file of (user, rating) pairs for one movie and timestamp into bronze."""

    def ingest(*ratings):
        lines = [
            f"{to_epoch_seconds('1998-02-01')},{user},3,{rating}"
            for user, rating in ratings
        ]
        (tmp_path / "extract.csv").write_text("\n".join([FILES["ratings"][0], *lines]))
        assert run("bronze", "--source", "ratings", f"{tmp_path}/extract.csv") == 0

    return ingest


@pytest.mark.parametrize("repair", [("restate", "--month", "1998-02"), ("purge",)])
def test_repair_rejects_partial_extract_unless_forced(lake, run, land_ratings, repair):
    land_ratings((1, 1), (2, 2))
    assert run("catch-up", "--end", "1998-03-01") == 0
    land_ratings((2, 2))
    with pytest.raises(RepairRefusedError):
        run(*repair)
    assert stored_ratings(lake) == [1.0, 2.0]
    assert run(*repair, "--force") == 0
    assert stored_ratings(lake) == [2.0]


@pytest.mark.parametrize("repair", [("restate", "--month", "1998-02"), ("correct",)])
def test_repair_uses_last_line_in_file_for_duplicate_key(
    lake, run, land_ratings, repair
):
    land_ratings((1, 5))
    assert run("catch-up", "--end", "1998-03-01") == 0
    land_ratings((1, 5), (1, 2))
    assert run(*repair) == 0
    assert stored_ratings(lake) == [2.0]


def test_rolls_back_run_with_custom_date_format(lake, run, sources):
    assert (
        run("weekly", *sources, "--end", "1997-09-28", "--date-formats", "yyyy-M-d")
        == 0
    )
    assert rows_of(lake.gold_movies.read(), "item_id") == [(1,)]
    assert run("rollback") == run("mend-users") == 0
    assert stored_ratings(lake) == rows_of(lake.gold_movies.read()) == []


def test_lists_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "ledger_audit: Check the logged size" in capsys.readouterr().out


def test_writes_query_result_to_output_folder(spark, table_folder, tmp_path):
    output = f"{tmp_path}/marks.parquet"
    tables = table_folder("made-up-1")
    assert (
        main(
            ["query", "--name", "ledger_marks", "--tables", tables, "--output", output]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 6
