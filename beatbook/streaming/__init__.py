"""Structured Streaming jobs that incrementally maintain tables as updates arrive.

Each job reads Parquet files from inbox directories. A call processes all available files and
stops; the next call resumes from the checkpoint. Reports can arrive months or years late and must
still be counted, so no job uses a watermark, and state is stored in RocksDB instead of on the heap.

Each job also has an entry point that takes `(spark, data_dir)`, replays the landed tables through
the job in several batches, and returns the final table.
"""
