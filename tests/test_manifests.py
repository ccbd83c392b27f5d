"""Manifest parsers on hand-written files."""

from supplyline.schemas import MANIFESTS
from supplyline.sources import manifests as mf


def parse(spark, files):
    df = spark.createDataFrame([(i, p, b) for i, (p, b) in enumerate(files, start=1)], MANIFESTS)
    parsed = mf.parse_manifests(df)
    deps = [(r["manifest_id"], r["package_name"], r["spec"], r["version"]) for r in mf.dependencies(parsed).collect()]
    bad = sorted((r["manifest_id"], r["reason"]) for r in mf.quarantine(parsed).collect())
    return sorted(deps, key=str), bad


def test_package_json(spark):
    body = ('{"dependencies":{"a":"^1.0.0","b":"1.2.3-rc.1+b.2"},"devDependencies":{"a":"1.2.0"},'
            '"peerDependencies":null,"optionalDependencies":{"c":"npm:d@^1","e":"file:../x","f":"*"}}')
    deps, bad = parse(spark, [("r/package.json", body)])
    assert deps == sorted([(1, "a", "^1.0.0", None), (1, "b", "1.2.3-rc.1+b.2", "1.2.3-rc.1+b.2"),
                           (1, "a", "1.2.0", "1.2.0"), (1, "c", "npm:d@^1", None), (1, "e", "file:../x", None),
                           (1, "f", "*", None)], key=str)
    assert bad == []


def test_package_lock_flat_and_nested(spark):
    flat = ('{"packages":{"":{"name":"root"},"node_modules/a/node_modules/@s/b":{"version":"2.0.0"},'
            '"node_modules/c":{"link":true,"resolved":"x"},"node_modules/d":{"link":true,"version":"9.9.9"}}}')
    nested = ('{"dependencies":{"a":{"version":"1.0.0","dependencies":{"b":{"version":"2.0.0",'
              '"dependencies":{"a":{"version":"0.1.0"}}}}},"c":{"bundled":true}}}')
    deps, bad = parse(spark, [("x/package-lock.json", flat), ("y/package-lock.json", nested)])
    assert deps == sorted([(1, "@s/b", "2.0.0", "2.0.0"), (2, "a", "1.0.0", "1.0.0"), (2, "b", "2.0.0", "2.0.0"),
                           (2, "a", "0.1.0", "0.1.0"), (2, "c", None, None)], key=str)
    assert bad == []


def test_yarn_lock_both_syntaxes(spark):
    classic = ('# yarn lockfile v1\n\n\n"@s/b@^2.0.0", "@s/b@^2.1.0":\n  version "2.1.3"\n  resolved "x"\n\n'
               'a@^1.0.0:\n  version "1.0.5"\n')
    berry = ('__metadata:\n  version: 6\n\n"a@npm:^1.0.0, a@npm:~1.0.0":\n  version: 1.0.1\n  resolution: "a@npm:1.0.1"\n\n'
             '"root@workspace:.":\n  version: 0.0.0-use.local\n')
    deps, bad = parse(spark, [("yarn.lock", classic), ("w/yarn.lock", berry)])
    assert deps == sorted([(1, "@s/b", "2.1.3", "2.1.3"), (1, "a", "1.0.5", "1.0.5"), (2, "a", "1.0.1", "1.0.1")], key=str)
    assert bad == []


def test_requirements(spark):
    body = ("# note\n-r more.txt\n--index-url https://x/simple\nMy_Pkg[extra]==1.0 ; python_version>\"3\"\n"
            "other>=2\nthird==1.0 \\\n    --hash=sha256:abc\nbare\nstar==1.*\nrange>=1,<2\n-e git+https://x#egg=y\n"
            "./local\nhttps://x/y.whl\nspaced == 3.0  # pinned\n")
    deps, bad = parse(spark, [("requirements.txt", body)])
    assert deps == sorted([(1, "my-pkg", "==1.0", "1.0"), (1, "other", ">=2", None), (1, "third", "==1.0", "1.0"),
                           (1, "bare", None, None), (1, "star", "==1.*", None), (1, "range", ">=1,<2", None),
                           (1, "spaced", "==3.0", "3.0")], key=str)
    assert bad == []


def test_poetry_lock(spark):
    body = ('[[package]]\nname = "A_b"\nversion = "1.0"\n\n[package.dependencies]\nb = ">=2"\n\n'
            '[[package]]\nname = "c"\nversion = \'2.0\'\n\n[[package]]\nname = "d"\n\n'
            '[metadata]\nlock-version = "2.0"\n')
    deps, bad = parse(spark, [("poetry.lock", body)])
    assert deps == sorted([(1, "a-b", "1.0", "1.0"), (1, "c", "2.0", "2.0"), (1, "d", None, None)], key=str)


def test_quarantine_unknown_and_unreadable(spark):
    files = [("p/pom.xml", "<project></project>"), ("package.json", '{"dependencies": {"a": '),
             ("x/package.json", "<project></project>"), ("requirements.txt", "\x00\x01binary"),
             ("y/package.json", '{"name":"no-deps"}')]
    deps, bad = parse(spark, files)
    assert deps == []
    assert bad == [(1, "unknown format"), (2, "unreadable body"), (3, "unreadable body"), (4, "unreadable body")]
