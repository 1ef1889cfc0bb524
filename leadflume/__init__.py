"""Customer-acquisition analytics on Spark: from ad spend, web visits and CRM extracts to funnel reports."""

from leadflume.rules import Rules
from leadflume.selection import Selection
from leadflume.session import build_session
from leadflume.sources.extracts import Extracts

__all__ = ["Extracts", "Rules", "Selection", "build_session"]
