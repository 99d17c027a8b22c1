"""Two example jobs built from steps. Run them as is or use them as templates."""

from loglathe.functions.time import http_time
from loglathe.ingest.custom import CustomJob
from loglathe.operators.patterns import PatternSet
from loglathe.operators.processors import AddTags, Drop, Extract, ParseDate, Remove
from loglathe.operators.routing import Routes
from loglathe.parsers.syslog import parse_syslog
from loglathe.sources.landing import LandingSource

_LOGIN_PATTERNS = PatternSet(
    [
        "login %{LETTERS:login.outcome}(?: for (?:unknown user )?%{TOKEN:login.user} from %{TOKEN:login.ip})?"
    ]
)
_REQUEST_PATTERNS = PatternSet(
    [
        r'\A%{TOKEN:client.ip} [^\[]*\[%{IN_BRACKETS:time}\] "%{IN_QUOTES:http.line}" %{INT:http.status:int}'
    ]
)


def build_logins_job(
    envelopes: LandingSource, output_dir: str, state_dir: str
) -> CustomJob:
    """Build a job that parses syslog envelopes into the `logins` table and tags failed attempts."""
    steps = [
        parse_syslog,
        Extract("message", _LOGIN_PATTERNS, on_failure=[Drop()]),
        AddTags(["alert"], when="login.outcome = 'failed'"),
        Remove(["original", "failure"]),
    ]
    return CustomJob(
        envelopes,
        output_dir,
        state_dir,
        name="logins",
        steps=steps,
        routes=Routes("logins"),
    )


def failed_requests_job(
    access_logs: LandingSource | str, output_dir: str, state_dir: str
) -> CustomJob:
    """Build a job that routes HTTP errors in access logs to `failed_requests` and unparseable lines to `odd_lines`."""
    steps = [
        Extract("message", _REQUEST_PATTERNS, name="request"),
        Drop(when="http.status < 400"),
        ParseDate("time", [http_time()], name="time"),
    ]
    routes = Routes("failed_requests", {"odd_lines": "error.message IS NOT NULL"})
    return CustomJob(
        access_logs,
        output_dir,
        state_dir,
        name="failed-requests",
        steps=steps,
        routes=routes,
    )
