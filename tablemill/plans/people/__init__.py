"""Jobs for processing a text export of person records."""

from tablemill.plans.people.deduplication import deduplicate_people

__all__ = ["deduplicate_people"]
