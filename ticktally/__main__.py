from ticktally.cli import main

main()
