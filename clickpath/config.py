"""Domain constants of the conversion pipeline, gathered as one frozen settings object.

Every operator takes a ``Settings`` (default ``DEFAULTS``) so that a deployment can change the
target actions, the categoricals or the source rules without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Event actions that count as a conversion ("target action") on the site.
TARGET_ACTIONS = (
    "sub_car_claim_click",
    "sub_car_claim_submit_click",
    "sub_open_dialog_click",
    "sub_custom_question_submit_click",
    "sub_call_number_click",
    "sub_callback_submit_click",
    "sub_submit_success",
    "sub_car_request_submit_click",
)

# The 13 session attributes used as categorical model inputs, in model order.
CATEGORICALS = (
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_adcontent",
    "utm_keyword",
    "device_category",
    "device_os",
    "device_brand",
    "device_model",
    "device_screen_resolution",
    "device_browser",
    "geo_country",
    "geo_city",
)

# Text that replaces a missing categorical value.
FILL_VALUE = "(none)"

# Query-string tags parsed from hit URLs.
UTM_TAGS = ("utm_source", "utm_medium")

# URL sources folded into "google" before rare sources are pruned.
SOURCE_ALIASES = {"google_poisk": "google", "google_poisk_web": "google"}

# URL sources removed from the final source block.
SOURCE_DENYLIST = (
    "google_poisk",
    "google_poisk_web",
    "yandex_poisk",
    "yandex_poisk_web",
    "dzen",
    "vk",
    "fb",
)

# Session columns that are never model inputs.
NON_FEATURE_COLUMNS = ("client_id", "visit_date", "visit_time")

# Feature-map key prefixes per block; blocks keep separate namespaces.
BLOCK_PREFIX = {"source": "src__", "vehicle": "car__", "brand": "brand__"}
BLOCK_ORDER = ("source", "vehicle", "brand")


@dataclass(frozen=True)
class Settings:
    target_actions: tuple[str, ...] = TARGET_ACTIONS
    categoricals: tuple[str, ...] = CATEGORICALS
    fill_value: str = FILL_VALUE
    source_aliases: tuple[tuple[str, str], ...] = tuple(SOURCE_ALIASES.items())
    source_denylist: tuple[str, ...] = SOURCE_DENYLIST
    # A source survives when its rounded mass over the batch is strictly above this.
    rare_source_mass: float = 1.0
    mass_round_digits: int = 9


DEFAULTS = Settings()
