"""Tests for contest page parsing, results and ratings. All pages and surfers are synthetic test data."""

import random
from collections import defaultdict
from itertools import permutations

import pytest
from swellhouse.learning.ratings import rate_surfers, surfer_strengths
from swellhouse.plans.contests import (
    heat_page_records,
    get_scored_entries,
    surfer_leaderboard,
)
from swellhouse.sources.raw import RawTables
from tests.rows import at, make_df, collect_tuples, write_tables


def athlete(surfer, score="10", counted=None):
    id_attribute = f' data-athlete-id="{surfer}"' if surfer else ""
    waves_html = (
        ""
        if counted is None
        else f'<p class="hot-heat-athlete__counted-waves">{counted}</p>'
    )
    return f"""<div{id_attribute} class="hot-heat-athlete"><b class="hot-heat-athlete__name--full">{surfer}</b>
        <i class="hot-heat-athlete__score">{score}</i>{waves_html}</div>"""


def heat(number, *athletes):
    return f'<div class="post-event-watch-heat-grid__heat" data-heat-number="{number}">{"".join(athletes)}</div>'


def test_parses_heat_records_from_html_structure(spark, tmp_path):
    html = f"""
        <a data-gtm-event='{{"round_ids":"7","round_names":"Old","round_numbers":"1"}}'></a>
        <section data-round-id=7 class='wide post-event-watch-heat-grid__round'>
          <!-- {heat(9, athlete("commented"))} -->
          <script>var tag = '{heat(9, athlete("scripted"))}';</script>
          <div class="post-event-watch-heat-grid__heat" data-heat-number=" 2 ">
            <div class="hot-heat-athlete" data-athlete-id="nameless"></div>
            <div class="seeded hot-heat-athlete" data-athlete-id="007">
              <img class="athlete-country-flag" title="C&ocirc;te > d'Or"><i class="athlete-country-flag" title="x"></i>
              <span class="hot-heat-athlete__name--fuller">no</span>
              <span class="hot-heat-athlete__name--full"> Ren&eacute; <span>O&#39;Neil</span> </span>
              <span class="hot-heat-athlete__name--full">second</span><br>
              <p class="hot-heat-athlete__num-waves">took 12 of 15</p>
              <p class="hot-heat-athlete__counted-waves">7.5 + 6 + 1</p>
            </div>
          </div>
          {athlete("outside a heat")}
        </section>
        {heat(3, athlete("late", " 8.25 ", counted="8.25"))}
        <a data-gtm-event="{{&quot;round_ids&quot;:&quot;7&quot;,&quot;round_names&quot;:&quot;Final&quot;,
            &quot;round_numbers&quot;:&quot;2&quot;}}"></a>
        <a data-gtm-event='{{"round_ids":"7","round_names":"Incomplete"}}'></a>"""
    data_dir = write_tables(tmp_path, contest_pages=[{"page_id": 1, "html": html}] * 2)
    assert collect_tuples(heat_page_records(spark, data_dir)) == [
        (1, 1, "Final", 2, "007", "René O'Neil", "Côte > d'Or", None, 12, 7.5, 6),
        (1, 2, None, 3, "late", "late", None, 8.25, None, None, None),
    ]


def test_rejects_page_with_any_malformed_number(spark, tmp_path):
    invalid_heats = [
        heat("x", athlete("a")),
        *(heat(1, athlete("a", score)) for score in ("INT 5", "", "NaN", "5d")),
    ]
    invalid_heats += [
        heat(1, athlete("a", counted=counted))
        for counted in ("none", "5 +", "5 + 4 + x")
    ]
    pages = [
        heat(1, athlete("good", counted="")) + invalid_heat
        for invalid_heat in ["", *invalid_heats]
    ]
    data_dir = write_tables(
        tmp_path, contest_pages=[{"html": html} for html in [*pages, None, ""]]
    )
    assert collect_tuples(
        heat_page_records(spark, data_dir), "page_id", "surfer_id"
    ) == [(1, "good")]


def test_leaderboard_ties_share_wins_and_ranks(spark, tmp_path):
    main_html = heat(
        1, athlete("a", 9, "5+4"), athlete("b", 9), athlete("c", 2)
    ) + heat(2, athlete("alone", 20))
    pages = [
        {"html": main_html},
        {
            "event_id": "cup",
            "tour": "junior",
            "html": heat(1, athlete("a", 1), athlete("c", 3)),
        },
    ]
    leaderboard_df = surfer_leaderboard(
        spark, write_tables(tmp_path, surf_spots=[{}], contest_pages=pages)
    )
    assert collect_tuples(leaderboard_df) == [
        ("junior", "a", 1, 1, 0, 1, None, 2),
        ("junior", "c", 1, 1, 1, 3, None, 1),
        ("main", "a", 1, 1, 1, 9, 5, 1),
        ("main", "alone", 1, 1, 0, 20, None, 3),
        ("main", "b", 1, 1, 1, 9, None, 1),
        ("main", "c", 1, 1, 0, 2, None, 4),
    ]


def assert_matches_pairwise_ratings(ratings_df, entries, updates):
    heats = defaultdict(list)
    opponents = defaultdict(list)
    points = defaultdict(float)
    for heat_id, surfer, score in entries:
        heats[heat_id].append((surfer, score))
    for heat_entries in heats.values():
        for (surfer, score), (opponent, opponent_score) in permutations(
            heat_entries, 2
        ):
            opponents[surfer].append(opponent)
            points[surfer] += (score > opponent_score) + (score == opponent_score) / 2
    strengths = dict.fromkeys(opponents, 1.0)
    for _ in range(updates):
        strengths = {
            surfer: (points[surfer] + 1)
            / (
                2 / (strength + 1)
                + sum(1 / (strength + strengths[o]) for o in opponents[surfer])
            )
            for surfer, strength in strengths.items()
        }
    assert collect_tuples(ratings_df) == [
        (
            surfer,
            len(opponents[surfer]),
            points[surfer],
            pytest.approx(strengths[surfer], rel=1e-10),
        )
        for surfer in sorted(strengths)
    ]


def test_strengths_match_pairwise_reference(spark, data_dir):
    entries = (
        get_scored_entries(RawTables(spark, data_dir))
        .select("heat", "surfer_id", "heat_score")
        .collect()
    )
    assert_matches_pairwise_ratings(
        surfer_strengths(spark, data_dir), entries, updates=20
    )


def test_large_heat_ratings_match_pairwise_reference(spark):
    rng = random.Random(2)
    entries = [(0, f"s{i}", rng.randrange(40)) for i in range(192)]
    entries += [
        (heat_id, f"s{i}", rng.randrange(9))
        for heat_id in range(1, 60)
        for i in rng.sample(range(250), heat_id % 4)
    ]
    ratings_df = rate_surfers(
        make_df(spark, "heat INT, surfer_id STRING, heat_score DOUBLE", entries)
    )
    assert_matches_pairwise_ratings(ratings_df, entries, updates=20)


def test_ratings_are_empty_without_pairwise_comparisons(spark):
    ratings_df = rate_surfers(
        make_df(
            spark,
            "heat INT, surfer_id STRING, heat_score DOUBLE",
            [(1, "a", 5), (2, "b", 6)],
        )
    )
    assert ratings_df.columns == ["surfer_id", "duels", "points", "strength"]
    assert ratings_df.isEmpty()
