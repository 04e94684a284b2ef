"""Jobs for sensor readings and per-device models."""

from tablemill.plans.devices.models import (
    device_custom_models,
    device_forest_training,
    device_linear_fits,
    device_linear_scoring,
    device_routed_scoring,
    readings_approx_quartiles,
    readings_cross_validation,
)

__all__ = [
    "device_custom_models",
    "device_forest_training",
    "device_linear_fits",
    "device_linear_scoring",
    "device_routed_scoring",
    "readings_approx_quartiles",
    "readings_cross_validation",
]
