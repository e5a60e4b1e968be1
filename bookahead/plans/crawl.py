"""Jobs over crawled index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookahead.operators import links as lk
from bookahead.plans.archives import ingest_archives
from bookahead.plans.sql_views import key_city, key_kind, key_scrape_date
from bookahead.plans.workspace import work_dir
from bookahead.sources import tables
from bookahead.sources.parquet_store import read_stored, write_table

_A_TAG = """(?is)<a\\s(?:[^>"'']|"[^"]*"|''[^'']*'')*>"""
_HREF = """(?is)\\shref\\s*=\\s*(?:"([^"]*)"|''([^'']*)'')"""

EXTRACT_LINKS_SQL = f"""
WITH p AS (SELECT page_id, list_filter(regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '{_A_TAG}'),
                                       lambda x: regexp_matches(x, '{_HREF}')) AS tags FROM index_pages)
SELECT page_id, CAST(i - 1 AS INT) AS pos,
       regexp_extract(tags[i], '{_HREF}', 1) || regexp_extract(tags[i], '{_HREF}', 2) AS href
FROM p, range(1, len(tags) + 1) r(i)"""

FILTER_DATASET_LINKS_SQL = f"""SELECT * FROM ({EXTRACT_LINKS_SQL})
WHERE len(string_split(href, '/')) > 4 AND string_split(href, '/')[-1] IN ('calendar.csv.gz', 'listings.csv.gz')"""

_REASON = """CASE WHEN NOT regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN 'relative'
  WHEN lower(regexp_extract(href, '^([A-Za-z][A-Za-z0-9+.-]*):', 1)) NOT IN ('http', 'https', 'ftp') THEN 'bad_scheme'
  WHEN NOT regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*://')
       OR regexp_replace(regexp_replace(regexp_extract(href, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '') = ''
       THEN 'no_host'
  WHEN regexp_matches(href, '\\s') THEN 'blank' END"""

_KEY = """url_decode(replace(string_split(href, '/')[-4], '+', '%2B')) || '_' || string_split(href, '/')[-3] || '_'
  || regexp_replace(string_split(href, '/')[-1], '\\.gz$', '')"""

DOWNLOAD_MANIFEST_SQL = f"""
SELECT page_id, pos, href, key, {key_city('key')} AS city, {key_scrape_date('key')} AS scrape_date,
       {key_kind('key')} AS kind, reason IS NULL AS is_valid
FROM (SELECT *, {_KEY} AS key, {_REASON} AS reason FROM ({FILTER_DATASET_LINKS_SQL}))"""

INVALID_DATASET_LINKS_SQL = f"""
SELECT page_id, pos, href, reason FROM (SELECT *, {_REASON} AS reason FROM ({FILTER_DATASET_LINKS_SQL}))
WHERE reason IS NOT NULL"""

DUPLICATE_ARCHIVE_KEYS_SQL = f"""
SELECT key, count(*) AS n_hrefs, list_sort(list(href)) AS hrefs
FROM (SELECT DISTINCT key, href FROM ({DOWNLOAD_MANIFEST_SQL}) WHERE key IS NOT NULL) GROUP BY key HAVING count(*) >= 2"""


def _links(spark, root):
    return lk.extract_links(tables.index_pages(spark, root))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return _links(spark, root)


def filter_dataset_links(spark: SparkSession, root: str) -> DataFrame:
    return lk.filter_dataset_links(_links(spark, root))


def download_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Dataset links with their keys; the fetch list and the invalid links are stored apart."""
    target = work_dir(spark, root, "manifest")
    manifest = lk.download_manifest(_links(spark, root))
    write_table(manifest, f"{target}/all")
    stored = read_stored(spark, f"{target}/all")
    write_table(stored.where("is_valid"), f"{target}/fetch")
    write_table(lk.invalid_dataset_links(stored.select("page_id", "pos", "href")), f"{target}/invalid")
    return stored.select("page_id", "pos", "href", "key", "city", "scrape_date", "kind", "is_valid")


def invalid_dataset_links(spark: SparkSession, root: str) -> DataFrame:
    """Dataset links of the right shape that are not fetchable, with the reason."""
    return lk.invalid_dataset_links(_links(spark, root))


def duplicate_archive_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys that two or more distinct links would write, with the sorted links."""
    return lk.duplicate_archive_keys(lk.download_manifest(_links(spark, root)))


def pending_downloads(spark: SparkSession, root: str) -> DataFrame:
    """The next crawl's work list: archives that index pages offer and the store still lacks."""
    manifest = lk.download_manifest(_links(spark, root))
    return lk.pending_downloads(manifest, tables.index_pages(spark, root), ingest_archives(spark, root), tables.archives(spark, root))
