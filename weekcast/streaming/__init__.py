"""Structured Streaming jobs over landing folders of Parquet files.

Each job keeps its progress in a checkpoint folder, so a restart after a stop
neither loses nor repeats input. Sources are folders that new files land in
(delivery lines, extract files, requests); each file is picked up once.
"""
