"""Test that synthetic uploads are complete, uniformly distributed and reproducible."""

import pytest

from tests.support import collect_sorted_rows
from wardstar.folders import read_table
from wardstar.synthetic import generator
from wardstar.synthetic.queries import synth_hospitals


def test_hospitals_have_unique_coordinates(spark, sample_data):
    hospitals = collect_sorted_rows(
        synth_hospitals(spark, str(sample_data / "sf0.001"))
    )
    assert len({(lat, lon) for _, lat, lon in hospitals}) == len(hospitals) == 32
    assert all(25 <= lat <= 48 and -124 <= lon <= -70 for _, lat, lon in hospitals)


def test_generated_lines_depend_only_on_seed(spark, spread_out):
    def generate_lines(session, seed, lines_per_batch):
        hospitals_df = generator.generate_hospital_catalogue(
            generator.generate_places(session), seed
        )
        lines_df = generator.generate_admission_lines(
            hospitals_df, 50, seed, lines_per_batch
        )
        return collect_sorted_rows(lines_df.drop("batch_no"))

    assert (
        generate_lines(spark, 1, 50)
        == generate_lines(spread_out, 1, 7)
        != generate_lines(spark, 2, 50)
    )
