"""The default ignore list for deployments that do not provide their own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from cliplake.functions.text import string_array

# Platform category names for entertainment, music, games, sport and lifestyle. These do not count
# toward a video's relevance.
IGNORED_CATEGORIES = (
    "Music",
    "Entertainment",
    "Music_of_Latin_America",
    "Film",
    "Humour",
    "Rock_music",
    "Pop_music",
    "Video_game_culture",
    "Hip_hop_music",
    "Hobby",
    "Role-playing_video_game",
    "Action_game",
    "Electronic_music",
    "Action-adventure_game",
    "Independent_music",
    "Sport",
    "Tourism",
    "Pet",
    "Music_of_Asia",
    "Vehicle",
    "Cricket",
    "Performing_arts",
    "Soul_music",
    "Strategy_video_game",
    "Food",
    "Reggae",
    "Simulation_video_game",
    "Association_football",
    "Rhythm_and_blues",
    "Physical_fitness",
    "Jazz",
    "Country_music",
    "Casual_game",
    "Christian_music",
    "Puzzle_video_game",
    "Fashion",
    "Classical_music",
    "Professional_wrestling",
    "Boxing",
    "Music_video_game",
    "Racing_video_game",
    "Volleyball",
    "Motorsport",
    "Mixed_martial_arts",
    "Sports_game",
    "Golf",
    "Baseball",
    "Physical_attractiveness",
    "Tennis",
    "Basketball",
)


def ignore_list(
    spark: SparkSession, entries: Sequence[str] = IGNORED_CATEGORIES
) -> DataFrame:
    """Build an ``ignored_topics`` DataFrame from category names or URLs."""
    return spark.range(1, numPartitions=1).select(
        explode(string_array(entries)).alias("entry")
    )
