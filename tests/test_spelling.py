import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from quayside.operators.spelling import cluster_model_families
from quayside.queries import inputs
from tests.helpers import assert_same_rows, make_line, rows, make_valued_df


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def compute_families_brute_force(lines_df):
    counts = Counter()
    spend = Counter()
    models_by_digits = defaultdict(set)
    for model, amount in rows(
        lines_df.filter("PARSED_MODEL <> ''"), "PARSED_MODEL", "GrandTotal_INR"
    ):
        counts[model] += 1
        spend[model] += amount
        models_by_digits[re.sub("[^0-9]", "", model)].add(model)
    models_by_digits.pop("", None)
    family_by_model = {model: {model} for model in counts}
    for models in models_by_digits.values():
        for first, second in combinations(models, 2):
            if is_one_edit_apart(first, second):
                merged = family_by_model[first] | family_by_model[second]
                family_by_model.update(dict.fromkeys(merged, merged))
    return [
        (
            model,
            min(members, key=lambda name: (-counts[name], name)),
            len(members),
            spend[model],
            sum(map(spend.get, members)),
        )
        for model, members in family_by_model.items()
    ]


@pytest.fixture(params=["made up", "supplied"])
def lines(request, spark, medium_dir):
    if request.param == "supplied":
        return inputs.load_valued_lines(spark, medium_dir)
    request.getfixturevalue("like_a_cluster")
    rng = random.Random(8)
    texts = ["".join(rng.choices("AAB12 -É😀", k=rng.randrange(8))) for _ in range(700)]
    texts += ["X7" + "Z" * 3000, "X7" + "Z" * 2999, "Y\n12 (", "Y 12 (", None]
    return make_valued_df(
        spark,
        [
            make_line(text=text, code=rng.choice([1, 2, None]), value=rng.randrange(9))
            for text in texts
        ],
    )


def test_model_families_match_brute_force(lines):
    assert_same_rows(
        rows(cluster_model_families(lines)), compute_families_brute_force(lines)
    )
