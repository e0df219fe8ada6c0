"""Reports on keywords, videos, comments and images."""
