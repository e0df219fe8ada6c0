"""Deployment-specific settings."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Weights:
    """Weights of views, likes and comments in a video's engagement score."""

    views: int = 1
    likes: int = 1
    comments: int = 1


@dataclass(frozen=True)
class Settings:
    """Names, URLs and options that jobs use to build their output.

    Attributes:
        owner: Value of ``data_owner`` on every collected row.
        watch_url: URL prefix that is prepended to a video id to form its page URL.
        image_url: Base URL for thumbnails, followed by ``<video id>/<size>.jpg``.
        category_url: URL prefix for bare category names on the ignore list.
        store_root: Root URI that is prepended to an object key to form an indexed image's path.
        image_prefix: Prefix of every object key in the image store.
        image_files: Whether each new image is also written as a file at its indexed path.
        languages: Language codes supported by consumers of the digest.
        weights: Engagement score weights.
    """

    owner: str = "collector"
    watch_url: str = "https://video.example/watch?v="
    image_url: str = "https://img.video.example/vi/"
    category_url: str = "https://wiki.example/wiki/"
    store_root: str = "s3://example-bucket/"
    image_prefix: str = "artifacts/thumbnails/"
    image_files: bool = False
    languages: tuple[str, ...] = ("en", "fr", "es", "de", "el", "it", "pl", "ro")
    weights: Weights = Weights()


DEFAULTS = Settings()
