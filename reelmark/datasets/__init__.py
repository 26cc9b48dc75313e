"""Columns, keys and cleaning rules for the movies, users and ratings datasets."""

from reelmark.datasets.movies import MOVIES
from reelmark.datasets.ratings import RATINGS
from reelmark.datasets.spec import Dataset
from reelmark.datasets.users import USERS

DATASETS = {dataset.name: dataset for dataset in (MOVIES, USERS, RATINGS)}

__all__ = ["DATASETS", "MOVIES", "RATINGS", "USERS", "Dataset"]
