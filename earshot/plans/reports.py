"""Reporting queries on listening activity. None of them modifies a source table."""

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.places import open_warehouse
from earshot.reports import charts, estimates, flat, habits, listeners
from earshot.sources.tables import Tables


def daily_listening_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listening minutes per UTC date from the legacy table, newest first."""
    return flat.compute_daily_minutes(Tables(spark, data_dir).legacy)


def hourly_playback_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per UTC hour of day in the legacy table."""
    return flat.count_hourly_plays(Tables(spark, data_dir).legacy)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most frequently credited artist names in the legacy table."""
    return flat.get_top_credited_names(Tables(spark, data_dir).legacy)


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most played tracks in the legacy table."""
    return flat.top_tracks(Tables(spark, data_dir).legacy)


def star_flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema to match the legacy table, so that legacy reports can run on new plays."""
    tables = Tables(spark, data_dir)
    return flat.build_flat_view(
        tables.fact, tables.tracks, tables.credits, tables.artists
    )


def unified_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily listening totals across the legacy table and the star schema, counting migrated plays once."""
    tables = Tables(spark, data_dir)
    return flat.compute_unified_daily_totals(tables.legacy, tables.fact, tables.tracks)


def star_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most played artists in the star schema, counting every artist credited on a track."""
    tables = Tables(spark, data_dir)
    return charts.top_artists(tables.plays, tables.credits, tables.artists)


def star_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most played tracks in the star schema, with their artists."""
    tables = Tables(spark, data_dir)
    return charts.top_tracks(
        tables.plays, tables.tracks, tables.credits, tables.artists
    )


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most played genres."""
    tables = Tables(spark, data_dir)
    return charts.top_genres(
        tables.plays, tables.credits, tables.artist_genres, tables.genres
    )


def weekly_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's five most played tracks, with the previous week's rank and weeks on the chart."""
    tables = Tables(spark, data_dir)
    return charts.weekly_chart(tables.plays, tables.tracks)


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each genre's share of all plays by month."""
    tables = Tables(spark, data_dir)
    return charts.genre_trend(
        tables.plays, tables.credits, tables.artist_genres, tables.genres
    )


def listening_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners for all 168 hours of the week, in local time."""
    tables = Tables(spark, data_dir)
    return charts.listening_clock(tables.plays, tables.listeners)


def listening_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up listening activity by month, weekday and hour, with all subtotals."""
    tables = Tables(spark, data_dir)
    return charts.rollup(tables.plays, tables.tracks)


def recent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each listener's 50 latest plays."""
    tables = Tables(spark, data_dir)
    return listeners.recent_plays(tables.plays, tables.tracks)


def listener_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each listener's five most played artists."""
    tables = Tables(spark, data_dir)
    return listeners.favourite_artists(tables.plays, tables.credits, tables.artists)


def listener_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's share of plays by genre."""
    tables = Tables(spark, data_dir)
    return listeners.genre_shares(
        tables.plays, tables.credits, tables.artist_genres, tables.genres
    )


def listener_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listening time, variety and favourites per listener and year."""
    tables = Tables(spark, data_dir)
    return listeners.yearly_recap(
        tables.plays, tables.tracks, tables.credits, tables.artist_genres, tables.genres
    )


def artist_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly discovered artists per listener and month, and how many were played again a month later."""
    tables = Tables(spark, data_dir)
    return listeners.artist_discovery(tables.fact, tables.credits)


def listener_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listener's plays and minutes per day in their local time zone."""
    tables = Tables(spark, data_dir)
    return habits.compute_local_daily_totals(
        tables.plays, tables.tracks, tables.listeners
    )


def listening_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series of minutes per listener, with moving averages."""
    tables = Tables(spark, data_dir)
    return habits.compute_daily_trend(tables.plays, tables.tracks)


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, starting a new session after more than 30 minutes of inactivity."""
    tables = Tables(spark, data_dir)
    return habits.sessions(tables.plays, tables.tracks)


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listener's longest and current streak of consecutive listening days."""
    return habits.compute_streaks(Tables(spark, data_dir).fact)


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate skip rates per track, inferring listening time from the start of the next play."""
    tables = Tables(spark, data_dir)
    return habits.compute_skip_rates(tables.plays, tables.tracks)


def track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five tracks that most often follow each track."""
    return habits.rank_next_tracks(Tables(spark, data_dir).plays)


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners per artist."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_artist_listeners(tables.fact, tables.credits)


def approx_daily_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily listening minutes for each month."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_daily_minutes_quantiles(tables.plays, tables.tracks)


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tracks with at least 0.2% of a month's plays, with estimated counts."""
    return estimates.find_frequent_tracks(Tables(spark, data_dir).plays)


def approx_active_listeners(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one compact sketch per date and use the sketches to estimate 1-, 7- and 28-day active listeners."""
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.append(
        {
            estimates.DAILY_SKETCHES: estimates.build_daily_sketches(
                Tables(spark, data_dir).fact
            )
        }
    )
    return estimates.estimate_active_listeners(warehouse.read(estimates.DAILY_SKETCHES))
