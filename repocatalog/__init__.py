"""Spark jobs that turn captured pages of a thesis repository into a queryable catalog."""

from repocatalog.site_profile import DEFAULT_SITE, Labels, Layout, Site, Wording

__all__ = ["DEFAULT_SITE", "Labels", "Layout", "Site", "Wording"]
