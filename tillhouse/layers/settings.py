"""Cleaning settings that are persisted when a warehouse is built and apply to all later loads."""

from __future__ import annotations

from tillhouse.rules import DEFAULT_CLEANING_CONFIG, Cleaning
from tillhouse.sources.warehouse import Warehouse

_CLEANING_PROPERTY = "settings.cleaning"


class SettingsError(ValueError):
    """Raised when a load requests settings that conflict with the warehouse's stored settings."""


def load_cleaning_settings(warehouse: Warehouse) -> Cleaning:
    """Return the warehouse's cleaning settings, or the defaults if none are stored."""
    stored_settings = warehouse.note(_CLEANING_PROPERTY)
    return Cleaning(**stored_settings) if stored_settings else DEFAULT_CLEANING_CONFIG


def save_cleaning_settings(warehouse: Warehouse, config: Cleaning) -> None:
    """Persist the settings. Only a job that rebuilds silver from bronze may change them."""
    warehouse.set_note(_CLEANING_PROPERTY, _serialize_settings(config))


def resolve_cleaning_settings(
    warehouse: Warehouse, requested: Cleaning | None = None
) -> Cleaning:
    """Return the settings for a load. The first load persists them and later loads inherit them."""
    with warehouse.update():
        if warehouse.note(_CLEANING_PROPERTY) is None:
            save_cleaning_settings(warehouse, requested or DEFAULT_CLEANING_CONFIG)
        elif requested is not None and _serialize_settings(requested) != warehouse.note(
            _CLEANING_PROPERTY
        ):
            raise SettingsError(
                f"The warehouse has {load_cleaning_settings(warehouse)}, not {requested}"
            )
    return load_cleaning_settings(warehouse)


def _serialize_settings(config: Cleaning) -> dict:
    return {
        "date_formats": list(config.date_formats),
        "rules": dict(config.rules),
        "ignore_case": config.ignore_case,
    }
