"""Synthetic data for three sites with a noise-free daily cycle that models should learn."""

from dataclasses import replace

from dewline.models import one_hour
from tests.build import make_response, room, sensor

SITES = (1, 2, 3)
BUCKETS = range(-4 * 96, 0)

# For tests that check job integration rather than forecast accuracy.
SMALL_ONE_HOUR_SETTINGS = replace(one_hour.BOOSTING_CONFIG, trees=2)


def _triangle_wave(index: int) -> int:
    return 48 - abs(index % 96 - 48)


def _make_site_readings(site_id: int) -> list[tuple]:
    temps = {index: 17 + 2 * site_id + 0.1 * _triangle_wave(index) for index in BUCKETS}
    humidities = {
        index: (45, 55, 85)[site_id - 1] - 0.25 * _triangle_wave(index)
        for index in BUCKETS
    }
    return sensor(site_id, "temperatur", temps) + sensor(
        site_id, "feuchtigkeit", humidities
    )


_OUTDOOR_TEMPS = [
    2 + 0.25 * _triangle_wave(index) for index in range(BUCKETS.start, 96)
]

MART = [row for site_id in SITES for row in _make_site_readings(site_id)]
RESPONSES = [
    make_response(site_id, site_id, _OUTDOOR_TEMPS, BUCKETS.start) for site_id in SITES
]
ROOMS = [room(site_id, site_id, "temperatur", "feuchtigkeit") for site_id in SITES]
